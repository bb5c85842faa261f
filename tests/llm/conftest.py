import pytest

# Made-up rows that every text operator must accept: null and empty texts, no words,
# repeats, ties, one very long text and columns whose names could clash.
ODD_TEXTS = [None, "", "   \n", "one", "one", "two words", "É é — 123 ...", "a b c d e f", "A b\tc d e f",
             "don't it'S <|endoftext|> x y", "long text with many words " * 9000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else f"s{i % 2}", 7, "x", 1.5)
            for i, t in enumerate(ODD_TEXTS)]
    rows.append((3, "one", "en", "s1", 1, "y", 0.0))
    names = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, size double"
    return spark.createDataFrame(rows, names)
