"""A learned job-post classifier, as an alternative to the lexicon score.

Features: hashed word unigrams and bigrams of the text (TF-IDF), the
lexicon score inputs (intent hit, number of topic terms, confidence), the
language and the retweet flag.  Model: logistic regression.  Labelled ids
are split into train and test by a deterministic hash of the id, so an id
always falls on the same side.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, StringIndexer, OneHotEncoder, VectorAssembler
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import posts

FEATURE_INPUTS = ("id", "text", "lang", "is_retweet")


def examples(archive: DataFrame) -> DataFrame:
    """One labelled example per id (rows of an id taken as one; a fixed one
    of them when labels disagree)."""
    rows = archive.where(F.col("label_job").isNotNull() & F.col("text").isNotNull() & F.col("id").isNotNull())
    pick = F.min(F.struct("text", "lang", "is_retweet", "label_job"))
    return rows.groupBy("id").agg(pick.alias("r")).select("id", "r.*")


def split_column(test_percent: int = 20) -> F.Column:
    """'train' or 'test' from a hash of the id."""
    return F.when(F.pmod(F.xxhash64("id"), F.lit(100)) < 100 - test_percent, "train").otherwise("test")


def featurize(df: DataFrame) -> DataFrame:
    """Add the numeric lexicon features the model uses."""
    with_found = posts.with_found_terms(df)
    return with_found.select(
        *[F.col(c) for c in df.columns],
        *posts.hit_columns(),
        *posts.score_columns(),
    ).select(
        *df.columns,
        F.col("intent_hit").cast("double").alias("f_intent"),
        F.col("topic_terms").cast("double").alias("f_topics"),
        F.col("confidence").cast("double").alias("f_conf"),
        F.coalesce(F.col("is_retweet").cast("double"), F.lit(0.0)).alias("f_retweet"),
        F.coalesce(F.col("lang"), F.lit("und")).alias("f_lang"),
    )


def pipeline(num_features: int = 1 << 14, reg: float = 0.02) -> Pipeline:
    tok = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}#+./]+", toLowercase=True)
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    tf1 = HashingTF(inputCol="words", outputCol="tf1", numFeatures=num_features)
    tf2 = HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=num_features)
    idf1 = IDF(inputCol="tf1", outputCol="idf1", minDocFreq=2)
    idf2 = IDF(inputCol="tf2", outputCol="idf2", minDocFreq=2)
    lang_idx = StringIndexer(inputCol="f_lang", outputCol="lang_idx", handleInvalid="keep")
    lang_vec = OneHotEncoder(inputCol="lang_idx", outputCol="lang_vec", handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=["idf1", "idf2", "lang_vec", "f_intent", "f_topics", "f_conf", "f_retweet"], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, tol=1e-5, regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[tok, bigrams, tf1, tf2, idf1, idf2, lang_idx, lang_vec, assemble, lr])


def train(archive: DataFrame, model_path: str | None = None, test_percent: int = 20) -> tuple[PipelineModel, DataFrame]:
    """Fit on the train side; returns the model and a (split, rows, auc) frame."""
    ex = featurize(examples(archive)).withColumn("split", split_column(test_percent)).withColumn(
        "label", F.col("label_job").cast("double")
    )
    # The labelled examples are few compared with the archive: keep them in
    # memory across the fitting passes instead of re-reading the archive.
    parallelism = archive.sparkSession.sparkContext.defaultParallelism
    ex = ex.coalesce(parallelism).cache()
    model = pipeline().fit(ex.where(F.col("split") == "train"))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(ex)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    rows = []
    for side in ("train", "test"):
        part = scored.where(F.col("split") == side)
        n = part.count()
        auc = evaluator.evaluate(part) if n and part.select("label").distinct().count() == 2 else None
        rows.append((side, n, auc))
    ex.unpersist()
    summary = archive.sparkSession.createDataFrame(rows, "split string, rows bigint, auc double")
    return model, summary


def score(model: PipelineModel, archive: DataFrame) -> DataFrame:
    """Probability of being a job post for every distinct id with text."""
    rows = archive.where(F.col("text").isNotNull() & F.col("id").isNotNull())
    one = rows.groupBy("id").agg(F.min(F.struct("text", "lang", "is_retweet")).alias("r")).select("id", "r.*")
    out = model.transform(featurize(one))
    return out.select("id", vector_to_array("probability")[1].alias("probability"))


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
