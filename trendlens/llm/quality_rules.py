"""Text quality from a sparse set of readable rules.

Small trees over text statistics propose rules (conjunctions of thresholds), a
lasso logistic regression keeps the few that matter, and the result is a plain
Spark column expression over the statistics.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.common import (
    cut_lineage,
    id_remainder,
    labelled_sample,
    map_slices,
    read_documents,
    split_words,
    sums_by_text,
    utf8_buffer,
)

# Labelled rows that the rules are fitted on, at most.
MAX_LABELLED = 50_000
# Tasks of each pass over that sample: a fit takes hundreds of short passes.
FIT_TASKS = 2
STATISTICS = [
    "words", "word_length", "upper_share", "digit_share", "symbol_share", "stop_marks", "line_breaks",
    "other_bytes", "distinct_share", "repeat_share",
]
Rule = tuple[tuple[str, bool, float], ...]

BYTES = np.arange(256)
KINDS = {
    "upper": (BYTES >= 65) & (BYTES <= 90),
    "digit": (BYTES >= 48) & (BYTES <= 57),
    "symbol": np.isin(BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~\"")),
    "stop": np.isin(BYTES, list(b".?!")),
    "break": BYTES == 10,
    "other": BYTES >= 128,
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the ``STATISTICS`` of each whole text; all are 0 for a text without words."""

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        data, at = utf8_buffer(rows.column("text"))
        size = np.maximum(np.diff(at), 1)
        kind = {name: sums_by_text(table[data].astype(np.int64), at) for name, table in KINDS.items()}
        words, offsets = split_words(rows.column("text"))
        codes, n = words.indices.to_numpy(), np.diff(offsets)
        some = np.maximum(n, 1)
        text = np.repeat(np.arange(len(n)), n)
        distinct = np.unique(text * (len(words.dictionary) + 1) + codes) // (len(words.dictionary) + 1)
        again = (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])
        values = {
            "words": n,
            "word_length": np.where(n > 0, size / some, 0),
            "upper_share": kind["upper"] / size,
            "digit_share": kind["digit"] / size,
            "symbol_share": kind["symbol"] / size,
            "stop_marks": kind["stop"] / some,
            "line_breaks": kind["break"] / some,
            "other_bytes": kind["other"] / size,
            "distinct_share": np.bincount(distinct, minlength=len(n)) / some,
            "repeat_share": np.bincount(text[1:][again], minlength=len(n)) / some,
        }
        columns = [pa.array(values[name], pa.float64()) for name in STATISTICS]
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], names=["doc_id", *STATISTICS])

    schema = "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS)
    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), work, schema)


def tree_rules(node, path: Rule = ()) -> list[Rule]:
    """The condition of every node below the root of a fitted tree."""
    rules = [path] if path else []
    if node.subtreeDepth() == 0:
        return rules
    split = node.split()
    name, threshold = STATISTICS[split.featureIndex()], split.threshold()
    for below, child in ((True, node.leftChild()), (False, node.rightChild())):
        rules += tree_rules(child, (*path, (name, below, threshold)))
    return rules


def rule_column(rule: Rule) -> Column:
    parts = [F.col(name) <= limit if below else F.col(name) > limit for name, below, limit in rule]
    return reduce(and_, parts).cast("double")


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> list[tuple[Rule, float]]:
    """Weighted rules for ``label`` over the statistics; the empty rule holds the intercept.

    Without both labels the result is the intercept alone, the smoothed share of 1.
    """
    n, ones = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < ones < n:
        return [((), float(np.log((ones + 0.5) / (n - ones + 0.5))))]
    data = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(labelled.coalesce(FIT_TASKS)).persist()
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, seed=7, subsamplingRate=0.7, featureSubsetStrategy="0.5"
    ).fit(data)
    data.unpersist()
    rules = list(dict.fromkeys(rule for tree in forest._java_obj.trees() for rule in tree_rules(tree.rootNode())))
    held = labelled.coalesce(FIT_TASKS).select("label", *[rule_column(r).alias(f"r{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    held = held.select("label", "features").persist()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=200).fit(held)
    held.unpersist()
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return [((), float(lasso.intercept)), *((rule, w) for rule, w in weights if w)]


def score_column(rules: list[tuple[Rule, float]]) -> Column:
    """The rules as one expression over the statistics: the probability of label 1."""
    total = sum((rule_column(rule) * w if rule else F.lit(w) for rule, w in rules), F.lit(0.0))
    return 1 / (1 + F.exp(-total))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of all documents by rules that have not seen a quarter of the labels."""
    statistics = cut_lineage(text_statistics(read_documents(spark, base_dir)))
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(id_remainder("doc_id", 4) != 2)
    sample = labelled_sample(labels, "quality", MAX_LABELLED)
    rules = fit_rules(cut_lineage(statistics.join(F.broadcast(sample), "doc_id")))
    return statistics.select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), score_column(rules).alias("score"), *STATISTICS
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
