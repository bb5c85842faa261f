"""Customer-churn jobs: profile, encode, split, model, report, score.

The encoded table keeps ``customerID`` and ``UpdatedAt`` beside the codes so
that one exact 70/30 split serves every later step and scored rows can be
traced to their source records.  Code tables and fitted models are written to
the session's shared folder and read back, which also cuts the lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.ml import evaluation as ev
from trendlens.ml import models
from trendlens.ml.cutoff_logistic import fit_before_cutoffs
from trendlens.operators import encoding, profile, ranking
from trendlens.operators.survival import survival_curve
from trendlens.operators.trending import table_shape
from trendlens.operators.upsert import LatestStateTable, latest_per_key
from trendlens.session import new_folder, stored
from trendlens.sources.tables import CHURN_SCHEMA, Tables

ID_COLUMNS = ("customerID", "UpdatedAt")
TARGET = "Churn"
FEATURES = (
    "gender", "SeniorCitizen", "Partner", "PhoneService", "StreamingTV", "InternetService",
    "PaperlessBilling", "tenure", "MonthlyCharges", "TotalCharges",
)
TEXT_COLUMNS = (
    "gender", "SeniorCitizen", "Partner", "PhoneService", "StreamingTV", "InternetService",
    "PaperlessBilling", "Churn",
)
TEST_FRACTION = 0.3
SPLIT_SEED = 42


def _churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).churn_customers


# Profiling -----------------------------------------------------------------

def churn_table_shape_job(spark, base_dir):
    return table_shape(_churn(spark, base_dir))


def customer_count_distinct_job(spark, base_dir):
    return profile.count_distinct(_churn(spark, base_dir), "customerID", out="customers")


def churn_head_job(spark, base_dir, n: int = 5):
    return profile.head(_churn(spark, base_dir), n)


def churn_value_counts_job(spark, base_dir):
    return profile.value_counts(_churn(spark, base_dir), TARGET)


def churn_class_shares_job(spark, base_dir):
    return profile.class_shares(_churn(spark, base_dir), TARGET)


def churn_class_histogram_job(spark, base_dir):
    return profile.class_histogram(_churn(spark, base_dir), TARGET)


def churn_category_class_counts_job(spark, base_dir):
    return profile.category_class_counts(_churn(spark, base_dir), class_col=TARGET)


def churn_filter_class_job(spark, base_dir, value: str = "Yes"):
    return profile.filter_equals(_churn(spark, base_dir), TARGET, value)


def churn_drop_columns_job(spark, base_dir):
    return profile.drop_columns(_churn(spark, base_dir), list(ID_COLUMNS))


def approx_churn_quartiles_job(spark, base_dir):
    return profile.approx_quartiles(_churn(spark, base_dir), ["tenure", "MonthlyCharges", "TotalCharges"])


# Encoding and splitting ----------------------------------------------------

@dataclass
class EncodedChurn:
    codes: DataFrame      # (column_name, value, code)
    encoded: DataFrame    # ids + coded columns, table order


def encode_churn(spark: SparkSession, churn: DataFrame) -> EncodedChurn:
    """Learn and store codes of the text columns, and encode."""
    codes = encoding.fit_codes(churn, list(TEXT_COLUMNS))
    return EncodedChurn(codes, encoding.apply_codes(churn, codes, list(TEXT_COLUMNS)))


def churn_label_encode_job(spark, base_dir):
    enc = encode_churn(spark, _churn(spark, base_dir))
    return profile.drop_columns(enc.encoded, list(ID_COLUMNS))


def churn_describe_job(spark, base_dir):
    enc = encode_churn(spark, _churn(spark, base_dir))
    return profile.describe(profile.drop_columns(enc.encoded, list(ID_COLUMNS)))


@dataclass
class ChurnSplit:
    rows: DataFrame       # encoded rows marked train or test
    shares: DataFrame     # churn shares within each of them


def split_churn(spark: SparkSession, encoded: DataFrame) -> ChurnSplit:
    """Exact 70/30 split of the encoded rows, stored with its churn shares."""
    folder = new_folder(spark, "churn-split")
    ranking.split_random(encoded, TEST_FRACTION, SPLIT_SEED).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    split_class_shares(rows).write.parquet(f"{folder}/shares")
    return ChurnSplit(rows, spark.read.parquet(f"{folder}/shares"))


def churn_split_random_job(spark, base_dir):
    enc = encode_churn(spark, _churn(spark, base_dir))
    return profile.drop_columns(split_churn(spark, enc.encoded).rows, list(ID_COLUMNS))


def split_class_shares(split: DataFrame) -> DataFrame:
    """Churn shares within train and within test, over rows whose churn is known."""
    counts = split.where(F.col(TARGET).isNotNull()).groupBy("split", TARGET).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("split")))


def churn_split_shares_job(spark, base_dir):
    """Whether the random split kept the churn shares alike in train and test."""
    enc = encode_churn(spark, _churn(spark, base_dir))
    return split_churn(spark, enc.encoded).shares


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null feature or target."""
    return df.na.drop(how="any", subset=[*FEATURES, TARGET])


def assemble(df: DataFrame) -> DataFrame:
    """Add ``features`` (vector of the ten predictors, as doubles) and ``label``."""
    cast = df.select(*[F.col(c) for c in df.columns if c not in FEATURES],
                     *[F.col(c).cast("double").alias(c) for c in FEATURES])
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(cast)
    return vec.withColumn("label", F.col(TARGET).cast("double"))


def churn_assemble_features_job(spark, base_dir):
    enc = encode_churn(spark, _churn(spark, base_dir))
    rows = complete_rows(enc.encoded)
    arr = F.array(*[F.col(c).cast("double") for c in FEATURES])
    return rows.select(arr.alias("features"), F.col(TARGET).cast("bigint").alias("label"))


# Modelling ------------------------------------------------------------------

@dataclass
class ChurnModel:
    """A fitted model with the codes and feature means of its training rows, kept in one folder."""

    model: PipelineModel
    codes: DataFrame
    means: DataFrame      # one row, one column per feature

    def save(self, folder: str) -> None:
        self.codes.write.parquet(f"{folder}/codes")
        self.means.write.parquet(f"{folder}/means")
        self.model.write().save(f"{folder}/model")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> ChurnModel:
        codes, means = (spark.read.parquet(f"{folder}/{part}") for part in ("codes", "means"))
        return ChurnModel(PipelineModel.load(f"{folder}/model"), codes, means)


def fit_churn_logistic(train: DataFrame, C: float = 1.0) -> PipelineModel:
    """Binary logistic regression on the unscaled coded predictors with an L2 penalty."""
    n = train.count()
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lr = models.logistic_regression(n, C=C, family="binomial", max_iter=1000, tol=1e-12)
    prepared = train.withColumn("label", F.col(TARGET).cast("double"))
    for c in FEATURES:
        prepared = prepared.withColumn(c, F.col(c).cast("double"))
    prepared = prepared.repartition(models.training_partitions(n)).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = Pipeline(stages=[assembler, lr]).fit(prepared)
    prepared.unpersist()
    return fitted


def _prepare(df: DataFrame) -> DataFrame:
    out = df.withColumn("label", F.col(TARGET).cast("double"))
    for c in FEATURES:
        out = out.withColumn(c, F.col(c).cast("double"))
    return out


@dataclass
class ChurnRun:
    split: DataFrame
    model: ChurnModel
    folder: str


def train_churn_model(spark: SparkSession, base_dir: str) -> ChurnRun:
    enc = encode_churn(spark, _churn(spark, base_dir))
    split = split_churn(spark, enc.encoded).rows
    train = complete_rows(split.where(F.col("split") == "train"))
    means = train.agg(*[F.avg(c).alias(c) for c in FEATURES])
    model, folder = ChurnModel(fit_churn_logistic(train), enc.codes, means), new_folder(spark, "churn-model")
    model.save(folder)
    return ChurnRun(split, model, folder)


def score_split(run: ChurnRun) -> DataFrame:
    rows = _prepare(complete_rows(run.split))
    scored = run.model.model.transform(rows)
    return scored.withColumn("p_churn", vector_to_array("probability")[1])


def churn_logistic_job(spark, base_dir):
    run = train_churn_model(spark, base_dir)
    lr = run.model.model.stages[-1]
    coefs = [("intercept", float(lr.intercept))] + [
        (name, float(v)) for name, v in zip(FEATURES, lr.coefficients.toArray())
    ]
    return spark.createDataFrame(coefs, "term string, coefficient double")


def churn_report_job(spark, base_dir):
    run = train_churn_model(spark, base_dir)
    scored = score_split(run)
    return ev.classification_report(scored, "label", "prediction", ["split"])


def churn_model_train_report_job(spark, base_dir):
    """Encode, split 70/30, fit and store the model with its code tables, report train and test."""
    run = train_churn_model(spark, base_dir)
    return ev.classification_report(score_split(run), "label", "prediction", ["split"])


def churn_confusion_matrix_job(spark, base_dir):
    run = train_churn_model(spark, base_dir)
    scored = score_split(run).where(F.col("split") == "test")
    return ev.confusion_matrix(scored, "label", "prediction", labels_known=(0, 1)).select(
        "true_label", "predicted_label", "rows"
    )


def churn_gradient_boosting_job(spark, base_dir):
    enc = encode_churn(spark, _churn(spark, base_dir))
    rows = assemble(complete_rows(split_churn(spark, enc.encoded).rows))
    train = rows.where(F.col("split") == "train")
    train = train.repartition(models.training_partitions(train.count())).persist(StorageLevel.MEMORY_AND_DISK)
    test = rows.where(F.col("split") == "test")
    gbt = models.gradient_boosting(seed=SPLIT_SEED).fit(train)
    scored = gbt.transform(test).withColumn("p_churn", vector_to_array("probability")[1])
    return scored.select(
        "customerID", "UpdatedAt", F.col("label").cast("bigint").alias("label"), "p_churn",
        F.when(F.col("p_churn") > 0.5, 1).otherwise(0).cast("bigint").alias("prediction"),
    )


def labelled_rows(churn: DataFrame, codes: DataFrame) -> DataFrame:
    """(at, label, features): update month, 1 for 'Yes' and 0 for 'No', and the ten coded predictors, none null."""
    coded = encoding.apply_codes(churn, codes, [c for c in TEXT_COLUMNS if c != TARGET])
    rows = coded.where(F.col(TARGET).isin("Yes", "No")).na.drop(how="any", subset=list(FEATURES))
    return rows.select(
        F.col("UpdatedAt").alias("at"), (F.col(TARGET) == "Yes").cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
    )


def score_by_month(rows: DataFrame, C: float = 1.0) -> DataFrame:
    """``rows`` (at, label, features) with the ``score`` of a model fitted on all earlier months.

    The score is the log-odds of leaving, and ``train_rows`` says how many rows the model was
    fitted on.  Months before which one of the labels has not occurred are left out.
    """
    months = rows.groupBy("at").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("churned")).orderBy("at").collect()
    cutoffs, train_rows, churned = {}, 0, 0
    for r in months:
        if 0 < churned < train_rows:
            cutoffs[r["at"]] = train_rows
        train_rows, churned = train_rows + r.n, churned + r.churned
    fitted = fit_before_cutoffs(rows, list(cutoffs), len(FEATURES), C) if cutoffs else {}
    table = [(m, cutoffs[m], float(w[0]), w[1:].tolist()) for m, w in fitted.items()]
    models_by_month = rows.sparkSession.createDataFrame(
        table, "at long, train_rows long, intercept double, coefficients array<double>")
    products = F.zip_with("features", "coefficients", lambda x, w: x * w)
    score = F.col("intercept") + F.aggregate(products, F.lit(0.0), lambda a, b: a + b)
    return rows.join(F.broadcast(models_by_month), "at").withColumn("score", score)


def backtest_by_month(rows: DataFrame, C: float = 1.0) -> DataFrame:
    """How well each month of ``rows`` (at, label, features) is foretold by all earlier months."""
    scored = score_by_month(rows, C)
    # Softplus of the score against the label: -ln(p) or -ln(1 - p) without rounding to 0.
    against = F.when(F.col("label") == 1, -F.col("score")).otherwise(F.col("score"))
    loss = F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))
    return scored.groupBy(F.col("at").alias("month"), "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum("label").cast("bigint").alias("churned"),
        F.sum(1 / (1 + F.exp(-F.col("score")))).alias("expected_churned"), F.avg(loss).alias("log_loss"),
        F.avg(((F.col("score") > 0) == (F.col("label") == 1)).cast("double")).alias("accuracy"),
    )


def stored_labelled_rows(churn: DataFrame) -> DataFrame:
    """The labelled rows of ``churn`` under its own codes, stored for the many passes of a fit."""
    return stored(labelled_rows(churn, encoding.fit_codes(churn, list(TEXT_COLUMNS))), "churn-labelled")


def churn_monthly_backtest_job(spark, base_dir):
    """How the churn model would have done each month, had it been fitted on the months before."""
    return backtest_by_month(stored_labelled_rows(_churn(spark, base_dir)))


def churn_threshold_curve_job(spark, base_dir):
    """How many customers each probability threshold flags, and how many who leave it catches.

    Every month is scored by a model of the months before, as it would be in use.
    """
    scored = score_by_month(stored_labelled_rows(_churn(spark, base_dir)))
    return ev.threshold_curve(scored, "label", 1 / (1 + F.exp(-F.col("score"))))


def churn_survival_curve_job(spark, base_dir):
    """The share of customers that stays beyond each month of tenure, per internet service.

    A customer counts once, by the latest record with a known label and tenure.
    """
    known = _churn(spark, base_dir).where(F.col(TARGET).isin("Yes", "No") & (F.col("tenure") >= 0))
    # Records of one month compare by the columns in this order.
    known = known.select("customerID", "UpdatedAt", "tenure", TARGET, "InternetService")
    latest = latest_per_key(known, "customerID", "UpdatedAt")
    return survival_curve(latest, "InternetService", "tenure", F.col(TARGET) == "Yes")


def score_customers(model: ChurnModel, latest: DataFrame) -> DataFrame:
    """``latest`` records with all features present: customerID, the encoded features and ``p_churn``."""
    coded = encoding.apply_codes(latest, model.codes, [c for c in TEXT_COLUMNS if c != TARGET])
    ready = _prepare(coded.withColumn(TARGET, F.lit(0)).na.drop(how="any", subset=list(FEATURES)))
    p_churn = vector_to_array("probability")[1].alias("p_churn")
    return model.model.transform(ready).select("customerID", *FEATURES, p_churn)


def churn_model_score_job(spark, base_dir):
    """Score each customer's latest record with the stored model and code tables."""
    model = ChurnModel.load(spark, train_churn_model(spark, base_dir).folder)
    latest = latest_per_key(_churn(spark, base_dir), "customerID", "UpdatedAt")
    out = latest.select("customerID").join(score_customers(model, latest).drop(*FEATURES), "customerID", "left")
    out = out.withColumn(
        "predicted", F.when(F.col("p_churn").isNull(), F.lit(None).cast("string"))
        .when(F.col("p_churn") > 0.5, "Yes").otherwise("No")
    )
    return stored(out, "churn-scores")


def risk_reasons(model: ChurnModel, scored: DataFrame) -> DataFrame:
    """How far each feature moves each customer's log-odds of leaving from those of the average customer.

    ``base`` is the average customer's log-odds; with the ten effects it adds up to the
    customer's own.  Rank 1 raises the risk most.  A customer's ten rows come from the one
    scored row, without a shuffle.
    """
    fitted, means = model.model.stages[-1], model.means.first()
    weights = dict(zip(FEATURES, fitted.coefficients.toArray().tolist(), strict=True))
    base = float(fitted.intercept) + sum(weights[c] * means[c] for c in FEATURES)
    # Sorted by falling effect, then by name.
    effects = F.sort_array(F.array(*[
        F.struct((-F.lit(weights[c]) * (F.col(c) - F.lit(means[c]))).alias("lowers"), F.lit(c).alias("feature"))
        for c in FEATURES]))
    rows = scored.select("customerID", F.posexplode(effects).alias("at", "x"))
    return rows.select("customerID", "x.feature", (-F.col("x.lowers")).alias("effect"), F.lit(base).alias("base"),
                       (F.col("at") + 1).cast("long").alias("reason_rank"))


def churn_risk_reasons_job(spark, base_dir):
    """Which attributes raise or lower each scored customer's risk, by the stored model; written as a table."""
    model = ChurnModel.load(spark, train_churn_model(spark, base_dir).folder)
    latest = latest_per_key(_churn(spark, base_dir), "customerID", "UpdatedAt")
    return stored(risk_reasons(model, score_customers(model, latest)), "churn-risk-reasons")


# Ingest and latest state ------------------------------------------------------

def churn_rules():
    """(name, condition) pairs a valid churn record satisfies."""
    return (
        ("churn_label", F.col("Churn").isin("Yes", "No")),
        ("tenure_present", F.col("tenure").isNotNull()),
        ("tenure_non_negative", F.col("tenure") >= 0),
        ("monthly_charges_present", F.col("MonthlyCharges").isNotNull()),
    )


def validate_churn(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid rows and quarantined rows with the rules they fail."""
    failed = F.filter(
        F.array(*[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in churn_rules()]),
        lambda x: x.isNotNull(),
    )
    checked = df.withColumn("failed_rules", failed)
    valid = checked.where(F.size("failed_rules") == 0).drop("failed_rules")
    quarantine = checked.where(F.size("failed_rules") > 0).withColumn(
        "failed_rule", F.element_at("failed_rules", 1)
    )
    return valid, quarantine


def churn_ingest_validate_job(spark, base_dir):
    """Write the valid churn records as the clean table and the rest to quarantine."""
    valid, quarantine = validate_churn(_churn(spark, base_dir))
    root = new_folder(spark, "churn-ingest")
    quarantine.write.parquet(f"{root}/quarantine")
    valid.write.parquet(f"{root}/clean")
    return spark.read.schema(CHURN_SCHEMA).parquet(f"{root}/clean")


def churn_latest_upsert_job(spark, base_dir):
    """Merge all monthly records that a latest-state table lacks, in one pass."""
    churn = _churn(spark, base_dir)
    table = LatestStateTable(spark, new_folder(spark, "churn-latest"), "customerID", "UpdatedAt",
                             CHURN_SCHEMA)
    months = [r[0] for r in churn.select("UpdatedAt").distinct().orderBy("UpdatedAt").collect()]
    table.merge_all(churn, "UpdatedAt", months)
    if months:
        table.merge(churn.where(F.col("UpdatedAt") == months[-1]), str(months[-1]))
    return table.read()
