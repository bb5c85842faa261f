"""Word tokens and TF-IDF features built from stock MLlib stages.

Tokens are maximal runs of two or more Unicode letters, digits or underscores
in the lower-cased text.  The vocabulary is learned from training rows only:
a term is kept when ``min_df * n <= df <= max_df * n``; terms are indexed in
code-point order; ``idf = ln((1 + n) / (1 + df)) + 1``; each row's
``count * idf`` vector is scaled to unit length.

Document frequencies are a grouped count over distinct (row, term) pairs.
The kept vocabulary, which the thresholds bound, becomes a
``CountVectorizerModel`` followed by ``ElementwiseProduct`` (idf) and
``Normalizer``, so the fitted features save and load with any pipeline.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, RegexTokenizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.encoding import text_sort_number
from trendlens.operators.joins import bounded_broadcast
from trendlens.operators.ranking import positions
from trendlens.session import stored

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
VOCABULARY_SCHEMA = "term string, term_index bigint, df bigint, idf double"


def tokenizer(input_col: str = "all_text", output_col: str = "tokens") -> RegexTokenizer:
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=TOKEN_PATTERN,
                          gaps=False, toLowercase=True, minTokenLength=1)


def tokenize(df: DataFrame, input_col: str = "all_text", output_col: str = "tokens") -> DataFrame:
    return tokenizer(input_col, output_col).transform(df)


@dataclass
class TfidfFit:
    model: PipelineModel       # text -> tokens -> counts -> weighted -> unit length
    vocabulary: DataFrame      # term, term_index, df, idf
    terms: list[str]
    n_docs: int


def learn_vocabulary(tokens: DataFrame, min_df: float, max_df: float,
                     tokens_col: str = "tokens") -> tuple[DataFrame, int]:
    """(term, term_index, df, idf) of the kept terms, and the number of rows."""
    n = tokens.count()
    per_doc = tokens.select(F.explode(F.array_distinct(tokens_col)).alias("term"))
    df_counts = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    # Decimal bounds: in floating point 0.7 * 90 falls just short of 63.
    least, most = (Decimal(str(share)) * n for share in (min_df, max_df))
    kept = df_counts.where(F.col("df").between(math.ceil(least), math.floor(most)))
    # Numbering reads the terms more than once; the texts should be read only once.
    kept = stored(kept.withColumn("_k", text_sort_number(F.col("term"))), "kept-terms")
    indexed = positions(kept, ["term"], "_k", out_col="term_index").drop("_k")
    idf = F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + 1.0
    return indexed.select("term", "term_index", F.col("df").cast("bigint").alias("df"), idf.alias("idf")), n


def fit_tfidf(train: DataFrame, min_df: float, max_df: float, text_col: str = "all_text",
              features_col: str = "features") -> TfidfFit:
    """Learn TF-IDF from ``train`` rows; returns the feature model and vocabulary table."""
    tok = tokenizer(text_col, "_tokens")
    vocab, n = learn_vocabulary(tok.transform(train), min_df, max_df, "_tokens")
    rows = vocab.orderBy("term_index").collect()
    terms = [r.term for r in rows]
    vocabulary = train.sparkSession.createDataFrame(rows, VOCABULARY_SCHEMA)
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol="_tokens", outputCol="_counts")
    counts.set(counts.minDF, float(min_df))
    counts.set(counts.maxDF, float(max_df))
    scale = ElementwiseProduct(scalingVec=Vectors.dense([r.idf for r in rows]),
                               inputCol="_counts", outputCol="_weighted")
    norm = Normalizer(p=2.0, inputCol="_weighted", outputCol=features_col)
    return TfidfFit(PipelineModel(stages=[tok, counts, scale, norm]), vocabulary, terms, n)


def features_of(fit: TfidfFit, df: DataFrame) -> DataFrame:
    """``df`` with its unit-length TF-IDF ``features`` (helper columns dropped)."""
    return fit.model.transform(df).drop("_tokens", "_counts", "_weighted")


def long_weights(fit: TfidfFit, df: DataFrame, key_cols: list[str], text_col: str = "all_text") -> DataFrame:
    """(keys..., term, weight) for every vocabulary term of each row, relationally.

    Counts per (row, term) are joined to the vocabulary's idf and divided by
    the row's Euclidean norm; rows without vocabulary terms give no rows.  The
    values equal those of :func:`features_of`.
    """
    toks = tokenizer(text_col, "_tokens").transform(df.select(*key_cols, text_col))
    occ = toks.select(*key_cols, F.explode("_tokens").alias("term"))
    counts = occ.groupBy(*key_cols, "term").agg(F.count(F.lit(1)).alias("_tf"))
    vocab = fit.vocabulary.select("term", "idf")
    raw = counts.join(bounded_broadcast(vocab), "term").withColumn("_raw", F.col("_tf") * F.col("idf"))
    norms = raw.groupBy(*key_cols).agg(F.sqrt(F.sum(F.col("_raw") * F.col("_raw"))).alias("_norm"))
    return raw.join(norms, list(key_cols)).select(*key_cols, "term", (F.col("_raw") / F.col("_norm")).alias("weight"))
