"""Catalogue CSV reading and table round trips."""

from __future__ import annotations

from shelfwise.operators.catalog import attach_stock, prepare_catalog
from shelfwise.sources.catalog_csv import read_catalog_csv
from shelfwise.sources.sinks import create_empty_tables, write_table
from shelfwise.sources.tables import load_table, table_from_rows

# A small export made up for the test: quoted commas, doubled quotes, an NA
# author, an empty author, accents and an unused extra column.
CSV = '''title,author,category_name,stars
"Salt, Smoke and Stone",Ana Ruiz,Travel,4.1
"The ""Quiet"" Orchard",NA,Fiction,3.9
Café Nights,,Fiction,4.5
Salt Road,  Bo Lind ,Travel,
"Salt, Smoke and Stone",Other Person,History,2.0
'''


def test_read_catalog_csv(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(CSV, encoding="utf-8")
    df = read_catalog_csv(spark, str(path))
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [
        (0, "Ana Ruiz", "Salt, Smoke and Stone", "Travel"),
        (1, None, 'The "Quiet" Orchard', "Fiction"),
        (2, None, "Café Nights", "Fiction"),
        (3, "  Bo Lind ", "Salt Road", "Travel"),
        (4, "Other Person", "Salt, Smoke and Stone", "History"),
    ]
    books, categories = prepare_catalog(df, n_libraries=2, max_books=None)
    got = sorted((r.book_id, r.title, r.author, r.category_id) for r in books.collect())
    assert got == [(1, "Salt, Smoke and Stone", "Ana Ruiz", 1), (2, "Salt Road", "  Bo Lind ", 1)]
    assert [tuple(r) for r in categories.collect()] == [(1, "Travel")]


def test_attach_stock_and_round_trip(spark, tmp_path):
    books = table_from_rows(spark, "books", [(1, "A", "X", 1, 1, None), (2, "B", "Y", 1, 2, None)]).drop(
        "total_quantity"
    )
    stock = spark.createDataFrame([(1, 4), (2, 0)], "book_id bigint, total_quantity int")
    with_stock = attach_stock(books, stock)
    root = str(tmp_path / "db")
    create_empty_tables(spark, root)
    assert load_table(spark, root, "loans").count() == 0
    write_table(with_stock.select("book_id", "title", "author", "category_id", "library_id", "total_quantity"),
                root, "books", mode="append")
    back = sorted(tuple(r) for r in load_table(spark, root, "books").collect())
    assert back == [(1, "A", "X", 1, 1, 4), (2, "B", "Y", 1, 2, 0)]
