"""Predicting a video's category from its prepared text.

Prepared rows (``indonesian_text_prep``) are split 80/20 by category, TF-IDF
is learned on the training rows only, and classifiers are compared, tuned by
stratified five-fold cross-validation, and finally packaged as one
``PipelineModel`` from raw text to category id that is saved, reloaded and
used for scoring.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, IndexToString, NGram, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.ml import evaluation as ev
from trendlens.ml import forest, models
from trendlens.ml import text_features as tf
from trendlens.ml.linear_svm import LinearSvm, fold_accuracies
from trendlens.operators import ranking
from trendlens.plans.text_prep import prepared_texts
from trendlens.session import new_folder, stored

DEV_FRACTION = 0.2
SEED = 11
COMPARE_MIN_DF = 0.15
FINAL_MIN_DF = 0.015
MAX_DF = 0.7
FOLDS = 5
SVM_GRID = (10.0, 1.0, 0.1, 0.05, 0.01)
FOREST_TREES = (10, 20, 25, 50, 75, 100, 125)
FOREST_DEPTHS = (5, 10, 25, 50)
FINAL_TREES = 75
FINAL_DEPTH = 50
MODEL_NAMES = ("logistic_regression", "naive_bayes", "svm", "decision_tree", "random_forest")


# Split -----------------------------------------------------------------------------

def split_prepared(spark: SparkSession, prepared: DataFrame) -> DataFrame:
    """Rows with text, marked 'train' or 'dev' (exact stratified sizes), stored."""
    rows = prepared.where(F.col("all_text").isNotNull())
    split = ranking.split_stratified(rows, "category_id", "snapshot_id", DEV_FRACTION, SEED)
    path = new_folder(spark, "category-split")
    split.write.parquet(path)
    return spark.read.parquet(path)


def split_stratified_job(spark, base_dir):
    split = split_prepared(spark, prepared_texts(spark, base_dir))
    return split.select("snapshot_id", "category_id", "split")


def tokenize_job(spark, base_dir):
    rows = prepared_texts(spark, base_dir).where(F.col("all_text").isNotNull())
    return tf.tokenize(rows).select("snapshot_id", "tokens")


# Features and labels -------------------------------------------------------------------

@dataclass
class TextData:
    split: DataFrame
    fit: tf.TfidfFit
    labels: list[int]           # category ids in label-index order
    train: DataFrame            # snapshot_id, category_id, label, features (cached)
    dev: DataFrame

    def n_train(self) -> int:
        return self.train.count()


def label_index(labels: list[int], col: Column) -> Column:
    """0-based index of the category id among the sorted training categories."""
    return (F.array_position(F.array(*[F.lit(v) for v in labels]), col) - 1).cast("double")


def category_of(labels: list[int], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in labels]), index.cast("int") + 1).cast("bigint")


def text_data(spark: SparkSession, base_dir: str, min_df: float = COMPARE_MIN_DF,
              max_df: float = MAX_DF, split: DataFrame | None = None) -> TextData:
    if split is None:
        split = split_prepared(spark, prepared_texts(spark, base_dir))
    train_rows = split.where(F.col("split") == "train")
    fit = tf.fit_tfidf(train_rows, min_df, max_df)
    labels = [r[0] for r in train_rows.select("category_id").distinct().orderBy("category_id").collect()]

    def featurise(rows: DataFrame) -> DataFrame:
        out = tf.features_of(fit, rows).select(
            "snapshot_id", "category_id", label_index(labels, F.col("category_id")).alias("label"), "features"
        )
        return out.repartition(models.training_partitions(rows.count())).persist(StorageLevel.MEMORY_AND_DISK)

    return TextData(split, fit, labels, featurise(train_rows), featurise(split.where(F.col("split") == "dev")))


def tfidf_vocabulary_job(spark, base_dir):
    return text_data(spark, base_dir).fit.vocabulary


def tfidf_transform_job(spark, base_dir):
    data = text_data(spark, base_dir)
    weights = tf.long_weights(data.fit, data.split, ["snapshot_id", "split"])
    return weights.select("snapshot_id", "split", "term", "weight")


def tfidf_table_job(spark, base_dir):
    """TF-IDF weights as a dense table: one row per prepared row, one column per term."""
    data = text_data(spark, base_dir)
    weights = tf.long_weights(data.fit, data.split, ["snapshot_id", "split"])
    wide = weights.groupBy("snapshot_id", "split").pivot("term", data.fit.terms).agg(F.first("weight"))
    keyed = data.split.select("snapshot_id", "split").join(wide, ["snapshot_id", "split"], "left")
    return keyed.fillna(0.0, subset=data.fit.terms) if data.fit.terms else keyed


# Models ---------------------------------------------------------------------------------

def naive_bayes_thresholds(train: DataFrame, n_classes: int) -> list[float]:
    """Thresholds that turn MLlib's smoothed class prior into the plain frequency.

    MLlib uses ln((n_c + 1) / (n + K)); dividing each class probability by
    exp(that - ln(n_c / n)) leaves prior ln(n_c / n) in the decision.
    """
    counts = {int(r.label): r["count"] for r in train.groupBy("label").count().collect()}
    n = sum(counts.values())
    return [((counts.get(i, 0) + 1) / (n + n_classes)) / (counts[i] / n) if counts.get(i) else 1e300
            for i in range(n_classes)]


def estimator(name: str, data: TextData, n_train: int, C: float = 1.0, num_trees: int = 100,
              max_depth: int | None = None):
    k = len(data.labels)
    if name == "logistic_regression":
        return models.logistic_regression(n_train, C=C, family="multinomial", max_iter=100)
    if name == "naive_bayes":
        nb = models.naive_bayes(1.0)
        return nb.setThresholds(naive_bayes_thresholds(data.train, k)) if k > 1 else nb
    if name == "svm":
        return LinearSvm(k, C)
    if name == "decision_tree":
        return forest.Forest(k, 1, models.usable_depth(max_depth), SEED, plain=True)
    if name == "random_forest":
        return forest.Forest(k, num_trees, models.usable_depth(max_depth), SEED)
    raise ValueError(f"unknown model {name}")


def predictions(model, data: TextData, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select("snapshot_id", "category_id",
                         category_of(data.labels, F.col("prediction")).alias("prediction"))


def dev_predictions(spark, base_dir, name: str) -> DataFrame:
    data = text_data(spark, base_dir)
    model = estimator(name, data, data.n_train()).fit(data.train)
    return predictions(model, data, data.dev)


def text_logistic_job(spark, base_dir):
    return dev_predictions(spark, base_dir, "logistic_regression")


def naive_bayes_job(spark, base_dir):
    return dev_predictions(spark, base_dir, "naive_bayes")


def linear_svm_job(spark, base_dir):
    return dev_predictions(spark, base_dir, "svm")


def decision_tree_job(spark, base_dir):
    return dev_predictions(spark, base_dir, "decision_tree")


def random_forest_job(spark, base_dir):
    return dev_predictions(spark, base_dir, "random_forest")


def classification_report_job(spark, base_dir):
    """Report of the naive Bayes predictions on the dev rows."""
    return ev.classification_report(naive_bayes_job(spark, base_dir), "category_id", "prediction")


def confusion_matrix_job(spark, base_dir):
    return ev.confusion_matrix(naive_bayes_job(spark, base_dir), "category_id", "prediction")


def category_model_comparison_job(spark, base_dir):
    """Fit the five classifiers on train rows and report each on the dev rows.

    The fits are independent, so they are submitted together and Spark
    schedules their jobs side by side.
    """
    data = text_data(spark, base_dir)
    n = data.n_train()

    def fit_and_predict(name):
        model = estimator(name, data, n).fit(data.train)
        return predictions(model, data, data.dev).withColumn("model", F.lit(name))

    with ThreadPoolExecutor(max_workers=len(MODEL_NAMES)) as pool:
        reports = list(pool.map(fit_and_predict, MODEL_NAMES))
    pairs = reports[0]
    for p in reports[1:]:
        pairs = pairs.unionByName(p)
    report = ev.classification_report(pairs, "category_id", "prediction", ["model"])
    path = new_folder(spark, "model-comparison")
    report.write.parquet(path)
    return spark.read.parquet(path)


# Cross-validation -----------------------------------------------------------------------

def with_folds(train: DataFrame, k: int = FOLDS) -> DataFrame:
    """Stratified folds: within each category, rows in arrival order are dealt 0..k-1."""
    ranked = ranking.positions(train, ["snapshot_id"], "snapshot_id", part_cols=["category_id"],
                               out_col="_pos")
    return ranked.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_pos")


def refit_and_report(spark, data: TextData, est, label: str) -> None:
    model = est.fit(data.train)
    train_pairs = predictions(model, data, data.train).withColumn("split", F.lit("train"))
    dev_pairs = predictions(model, data, data.dev).withColumn("split", F.lit("dev"))
    report = ev.classification_report(train_pairs.unionByName(dev_pairs), "category_id", "prediction", ["split"])
    report.write.parquet(new_folder(spark, label))


def category_svm_search_job(spark, base_dir, grid=SVM_GRID):
    data = text_data(spark, base_dir)
    means = fold_accuracies(with_folds(data.train), len(data.labels), grid, FOLDS).mean(axis=1).tolist()
    best = max(range(len(grid)), key=lambda i: (means[i], -i))
    refit_and_report(spark, data, estimator("svm", data, data.n_train(), C=grid[best]), "svm-search-report")
    rows = [(float(c), float(m), i == best) for i, (c, m) in enumerate(zip(grid, means))]
    return spark.createDataFrame(rows, "C double, mean_accuracy double, best boolean")


def category_forest_search_job(spark, base_dir, trees=FOREST_TREES, depths=FOREST_DEPTHS):
    data = text_data(spark, base_dir)
    pairs = list(itertools.product(trees, depths))
    sizes = [(t, models.usable_depth(d)) for t, d in pairs]
    means = forest.fold_accuracies(with_folds(data.train), len(data.labels), sizes, FOLDS, SEED).mean(axis=1).tolist()
    best = min(range(len(pairs)), key=lambda i: (-means[i], pairs[i][0], pairs[i][1]))
    t, d = pairs[best]
    refit_and_report(spark, data, estimator("random_forest", data, data.n_train(), num_trees=t, max_depth=d),
                     "forest-search-report")
    rows = [(t, d, models.usable_depth(d), float(m), i == best) for i, ((t, d), m) in enumerate(zip(pairs, means))]
    return spark.createDataFrame(
        rows, "num_trees bigint, max_depth bigint, depth_used bigint, mean_accuracy double, best boolean"
    )


# The final model -----------------------------------------------------------------------

@dataclass
class FinalModel:
    model: PipelineModel
    folder: str
    data: TextData


def fit_final_model(spark: SparkSession, base_dir: str, prepared: DataFrame | None = None) -> FinalModel:
    """TF-IDF (0.015 to 0.7) then a 75-tree forest, as one pipeline from text to category."""
    if prepared is None:
        prepared = prepared_texts(spark, base_dir)
    data = text_data(spark, base_dir, min_df=FINAL_MIN_DF, split=split_prepared(spark, prepared))
    trees = estimator("random_forest", data, data.n_train(), num_trees=FINAL_TREES,
                      max_depth=FINAL_DEPTH).fit(data.train)
    to_label = IndexToString(inputCol="prediction", outputCol="_predicted_text",
                             labels=[str(v) for v in data.labels])
    to_id = SQLTransformer(
        statement="SELECT *, CAST(_predicted_text AS BIGINT) AS predicted_category_id FROM __THIS__"
    )
    pipeline = PipelineModel(stages=[*data.fit.model.stages, trees, to_label, to_id])
    folder = new_folder(spark, "category-model")
    pipeline.write().save(folder)
    return FinalModel(pipeline, folder, data)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(snapshot_id, predicted_category_id) for rows with ``all_text``."""
    return model.transform(rows).select("snapshot_id", "predicted_category_id")


def asked_parameters() -> dict[str, float]:
    """The settings that define the final text model."""
    return {"min_df": FINAL_MIN_DF, "max_df": MAX_DF, "ngram_min": 1, "ngram_max": 1,
            "num_trees": FINAL_TREES, "max_depth": FINAL_DEPTH, "seed": SEED}


def model_parameters(model: PipelineModel) -> dict[str, float]:
    """The same settings as the stages of ``model`` report them."""
    counts = next(s for s in model.stages if isinstance(s, CountVectorizerModel))
    trees = next(s for s in model.stages if isinstance(s, forest.ForestModel))
    sizes = [s.getN() for s in model.stages if isinstance(s, NGram)] or [1]
    return {
        "min_df": counts.getMinDF(), "max_df": counts.getMaxDF(), "ngram_min": min(sizes), "ngram_max": max(sizes),
        "num_trees": trees.getOrDefault("numTrees"), "max_depth": trees.getOrDefault("maxDepth"),
        "seed": trees.getOrDefault("seed"),
    }


def reload_model(spark: SparkSession, final: FinalModel) -> tuple[PipelineModel, DataFrame]:
    """The saved model, and a stored table of its parameters beside those asked for."""
    model = PipelineModel.load(final.folder)
    loaded = model_parameters(model)
    rows = [(name, float(asked), float(loaded[name])) for name, asked in asked_parameters().items()]
    table = spark.createDataFrame(rows, "parameter string, asked double, loaded double")
    return model, stored(table.coalesce(1), "category-model-parameters")


def category_model_parameters_job(spark, base_dir):
    """Parameters of the final model as saved and loaded again; depth is at most the engine's largest."""
    return reload_model(spark, fit_final_model(spark, base_dir))[1]


def category_model_train_save_job(spark, base_dir):
    """Report the final model on train and dev rows, and as reloaded; its parameters are listed in a table."""
    final = fit_final_model(spark, base_dir)
    reloaded, _ = reload_model(spark, final)
    split = final.data.split

    def pairs(model, part, name):
        rows = split.where(F.col("split") == part)
        return model.transform(rows).select(
            "category_id", F.col("predicted_category_id").alias("prediction"), F.lit(name).alias("model")
        )

    all_pairs = pairs(final.model, "train", "train").unionByName(pairs(final.model, "dev", "dev")).unionByName(
        pairs(reloaded, "dev", "reloaded")
    )
    report = ev.classification_report(all_pairs, "category_id", "prediction", ["model"])
    path = new_folder(spark, "final-model-report")
    report.write.parquet(path)
    return spark.read.parquet(path)


def model_save_load_job(spark, base_dir):
    """Predictions on dev rows before saving and after reloading; the reloaded parameters are listed in a table."""
    final = fit_final_model(spark, base_dir)
    reloaded, _ = reload_model(spark, final)
    dev = final.data.split.where(F.col("split") == "dev")
    before = score(final.model, dev).withColumnRenamed("predicted_category_id", "before")
    after = score(reloaded, dev).withColumnRenamed("predicted_category_id", "after")
    return before.join(after, "snapshot_id").select("snapshot_id", "before", "after")


def category_model_score_job(spark, base_dir):
    """Score every prepared row with the saved model and store the predictions."""
    prepared = prepared_texts(spark, base_dir)
    final = fit_final_model(spark, base_dir, prepared)
    model = PipelineModel.load(final.folder)
    rows = prepared.where(F.col("all_text").isNotNull()).select("snapshot_id", "all_text")
    path = new_folder(spark, "category-scores")
    score(model, rows).write.parquet(path)
    return spark.read.parquet(path)


def prediction_shares(scored: DataFrame, train: DataFrame) -> DataFrame:
    """Each month's predicted categories of ``scored`` (trending_time, predicted_category_id) beside their train shares.

    One row per month and category of ``train``, also where nothing was predicted.
    """
    sizes = {r.category_id: r["count"] for r in train.groupBy("category_id").count().orderBy("category_id").collect()}
    total = sum(sizes.values())
    predicted = F.col("predicted_category_id")
    months = scored.groupBy(F.trunc("trending_time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("scored"), *[F.count(F.when(predicted == c, F.lit(1))).alias(f"_{c}") for c in sizes]
    )
    rows = [F.struct(F.lit(c).cast("bigint").alias("category_id"), F.col(f"_{c}").alias("predicted"),
                     F.lit(n / total).alias("train_share")) for c, n in sizes.items()]
    return months.select("month", "scored", F.inline(F.array(*rows))).select(
        "month", "category_id", "scored", "predicted", (F.col("predicted") / F.col("scored")).alias("predicted_share"), "train_share"
    )
