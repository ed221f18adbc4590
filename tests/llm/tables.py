"""Small document tables for tests, with the odd rows that every operator must take."""

LONG = "one two three four five " * 6000

ODD_TEXTS = [None, "", "   \n\t ", "word", "Same text twice over.", "Same text twice over.",
             "été ß 日本語 👩‍👧 naïve", "a\x00b\x1fc", LONG]


def documents(spark, texts, ids=None):
    """``doc_id`` and ``text`` with extra columns whose names operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "x", 1, 2) for i, t in zip(ids, texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, fingerprint string, row int, matches int").repartition(3)


def odd_documents(spark):
    """Null ids, repeated ids and repeated rows over all odd texts."""
    ids = [None, 1, 2, 3, 4, 4, 6, 7, 8]
    docs = documents(spark, ODD_TEXTS, ids)
    return docs.union(docs.limit(5))
