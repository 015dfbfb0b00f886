import pytest

from tests.llm.corpus import BENCHMARK_ITEM, EDGE_CASE_TEXTS, generate_text
from tests.support import append_parquet_file
from tidemark.llm.tables import BENCHMARK, DOCUMENTS, PAGES


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        }
    )


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    documents = [
        (
            i - 3,
            text,
            "south" if i % 5 else None,
            f"site{i % 2}" if i % 7 else None,
            None,
        )
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    bodies = [
        None,
        "",
        "a" * 999,
        "é" * 500,
        "WARC/1.1\r\n\r\n" * 90,
        generate_text(1, 90_000),
    ]
    urls = [
        None,
        "",
        "http://a.example/",
        "HTTPS://www.a.example",
        "not a\r\nurl 😀",
        "x" * 999,
    ]
    pages = [(i - 5, urls[i // 2 % 6], bodies[i % 6]) for i in range(20)]
    append_parquet_file(corpus_dir, DOCUMENTS, documents)
    append_parquet_file(corpus_dir, PAGES, pages)
    append_parquet_file(
        corpus_dir,
        BENCHMARK,
        [(1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (2, None), (None, ""), (3, "one")],
    )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in (DOCUMENTS, PAGES, BENCHMARK):
        append_parquet_file(corpus_dir, table, [])
    return str(corpus_dir)
