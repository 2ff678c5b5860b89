"""Scoring lexicons: ordered intent and topic term lists.

The order of terms matters: it fixes the order of extracted keywords.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Lexicon:
    """Two ordered term lists used by the job-post score.

    ``intent`` terms signal that a post offers a job; ``topic`` terms name a
    skill or field.  Terms are matched as literal, lower-case substrings.
    """

    intent: tuple[str, ...]
    topic: tuple[str, ...]
    name: str = "job"

    def __post_init__(self) -> None:
        object.__setattr__(self, "intent", tuple(self.intent))
        object.__setattr__(self, "topic", tuple(self.topic))

    def problems(self) -> list[tuple[str, int, str, str]]:
        """Return ``(category, position, term, problem)`` for every bad term.

        Problems: ``empty`` (empty or white space), ``comma`` (would corrupt the
        comma-joined keyword list), ``not_lower`` (text is lowered before
        matching, so such a term can never match) and ``duplicate``.
        """
        out = []
        for category, terms in (("intent", self.intent), ("topic", self.topic)):
            seen: set[str] = set()
            for pos, term in enumerate(terms):
                if term.strip() == "":
                    out.append((category, pos, term, "empty"))
                if "," in term:
                    out.append((category, pos, term, "comma"))
                if term != term.lower():
                    out.append((category, pos, term, "not_lower"))
                if term in seen:
                    out.append((category, pos, term, "duplicate"))
                seen.add(term)
        return out


# Default job-post lexicon: 8 intent terms, then 35 topic terms, in the order
# that fixes keyword output.  These exact strings define the project's score.
JOB_INTENT_TERMS = (
    "job opening", "hiring", "recruitment", "looking for",
    "#jobopening", "#job", "#hiring", "#recruit",
)
JOB_TOPIC_TERMS = (
    "developer", "tester", "devops", "software", "hardware",
    "python", ".net", "java", "react", "angular", "frontend",
    "backend", "web develop", "chip design", "vlsi",
    "data science", "data engineer", "ci/cd", "spark", "apache",
    "kafka", "aws", "azure", "cloud", "database", "oracle",
    "google", "microsoft", "macos", "windows", "linux", "ml",
    "machinelearning", "machine learning", "ai",
)

JOB_LEXICON = Lexicon(JOB_INTENT_TERMS, JOB_TOPIC_TERMS, name="job")

# Threshold above which a post counts as a likely job posting (strictly greater).
HIGH_CONFIDENCE_THRESHOLD = 0.5
