"""Learn muscle groups from coach-labelled exercise names and predict one for every
name athletes typed, including names the keyword rules leave as `Other`.

Names are normalised (lower case, trimmed, inner white space collapsed) before both
training and prediction, and predictions are made once per normalised name, so names
that differ only in case or spacing always get the same group, whatever the row order
or how often a name occurs. Features are the labelled names' words and character trigrams
with IDF weights; the classifier is a multinomial logistic regression, all Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, IndexToString, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Far above the distinct words or trigrams of the labelled names.
VOCABULARY = 1 << 20


def normalise(title: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))


def _features(df: DataFrame, title_col: str) -> DataFrame:
    norm = normalise(F.col(title_col))
    padded = F.concat(F.lit(" "), norm, F.lit(" "))
    return df.withColumn("norm", norm).withColumn("words", F.split(F.col("norm"), " ")).withColumn(
        "chars", F.split(padded, "")
    )


def training_pipeline(reg: float = 0.001, max_iter: int = 1000) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="muscle_group", outputCol="label", stringOrderType="alphabetAsc"),
            NGram(n=3, inputCol="chars", outputCol="trigrams"),
            CountVectorizer(inputCol="words", outputCol="tf_words", vocabSize=VOCABULARY),
            CountVectorizer(inputCol="trigrams", outputCol="tf_tri", vocabSize=VOCABULARY),
            IDF(inputCol="tf_words", outputCol="idf_words"),
            IDF(inputCol="tf_tri", outputCol="idf_tri"),
            VectorAssembler(inputCols=["idf_words", "idf_tri"], outputCol="features"),
            LogisticRegression(family="multinomial", regParam=reg, maxIter=max_iter),
        ]
    )


def train(labels: DataFrame) -> PipelineModel:
    """Fit on (exercise_title, muscle_group); each normalised name counts once, with
    the most frequent label among its spellings (ties by label name)."""
    feats = _features(labels.select("exercise_title", "muscle_group"), "exercise_title")
    per_name = feats.groupBy("norm", "muscle_group").agg(F.count(F.lit(1)).alias("n"))
    best = per_name.groupBy("norm").agg(
        F.max_by("muscle_group", F.struct(F.col("n"), F.col("muscle_group"))).alias("muscle_group")
    )
    train_rows = _features(best.withColumnRenamed("norm", "exercise_title"), "exercise_title")
    return training_pipeline().fit(train_rows)


def predict(model: PipelineModel, titles: DataFrame) -> DataFrame:
    """Muscle group and confidence per distinct exercise title, predicted once per
    normalised name and joined back to its spellings."""
    named = titles.select("exercise_title").where(F.col("exercise_title").isNotNull()).distinct()
    with_norm = named.withColumn("norm", normalise(F.col("exercise_title")))
    norms = _features(with_norm.select(F.col("norm").alias("_t")).distinct(), "_t").drop("_t")
    labels = model.stages[0].labelsArray[0]
    scored = model.transform(norms.withColumn("muscle_group", F.lit(labels[0])))
    scored = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(labels)).transform(scored)
    out = scored.select(
        "norm", F.col("predicted").alias("muscle_group"), F.array_max(vector_to_array("probability")).alias("confidence")
    )
    return with_norm.join(out, "norm").select("exercise_title", "muscle_group", "confidence")


def exercise_category_model(set_log: DataFrame, labels: DataFrame, model_path: str) -> DataFrame:
    """Train, store the model at `model_path` for reuse, and predict every title."""
    model = train(labels)
    model.write().save(model_path)
    return predict(PipelineModel.load(model_path), set_log)
