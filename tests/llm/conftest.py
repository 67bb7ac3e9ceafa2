import pytest

# Rows every operator must stand: null, empty and blank texts, a repeated row, a
# null id, a very long text, and columns named like those the operators add.
ODD_TEXTS = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "a b c d e f g"), (5, "a b c d e f g"), (None, "a b c d e f g"),
             (6, "word " * 60_000), (7, "Señor ▁ 漢字 😀 \x00 end")]


@pytest.fixture()
def odd_docs(spark):
    rows = [(i, text, "x", 0.5, "leaks") for i, text in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, leaks string")


@pytest.fixture()
def tables(spark, odd_docs, tmp_path):
    """A folder of small tables with the odd rows, and one with the same tables empty."""
    labels = spark.createDataFrame([(1, 1, 0), (None, 1, 0), (5, None, 0), (5, 0, 1)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, "a b c d e f g"), (2, None), (3, "")], "item_id long, text string")
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p>Hi&amp;bye"), (3, "u", "<p>Hi&amp;bye")],
                                  "page_id long, url string, html string")
    for name, table in {"documents": odd_docs, "labels": labels, "benchmark": benchmark, "pages": pages}.items():
        table.write.parquet(f"{tmp_path}/odd/{name}.parquet")
        table.limit(0).write.parquet(f"{tmp_path}/empty/{name}.parquet")
    return str(tmp_path)
