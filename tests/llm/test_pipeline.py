"""The corpus pipeline and its operators on odd tables: no rows, nulls, repeats and clashing names. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkbars.llm.decontamination import cut_passages, remove_contaminated
from sparkbars.llm.licenses import find_licenses
from sparkbars.llm.ngram_join import near_duplicates
from sparkbars.llm.repeats import remove_repeats
from sparkbars.llm.secret_scan import find_secrets
from sparkbars.llm.simhash import fingerprints

#: Names that operators give to columns of their own.
CLASHING = (
    "language overlap pass slot of in reading readings block n tokens passes before kinds secrets digest labels runs windows kept "
    "start end part shard size class_id node bits at term weight high low doc row"
).split()
DOCUMENTS = "doc_id long, text string, lang string, source string"


def sentence(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(n))


ITEM = sentence(1, 20)
ROWS = [
    (1, sentence(2, 80), "en", "web"),
    (2, sentence(2, 80), "en", "web"),  # a copy
    (3, sentence(3, 30) + " " + ITEM, "en", "web"),  # two fifths of it are a benchmark item
    (4, sentence(4, 600) + ". " + ITEM + ", " + sentence(5, 10), "en", None),  # 3 % of it are
    (5, None, None, None),
    (6, "", "en", "books"),
    (7, "12 !", "en", "books"),
    (8, sentence(8, 3), None, "books"),
    (8, sentence(9, 50), "en", "books"),  # a repeated id
    (None, sentence(10, 50), "en", "notes"),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([("a", ITEM), ("b", None), ("c", "")], "item_id string, text string")


@pytest.fixture()
def folder(tmp_path, benchmark):
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_stages_keep_clean_documents_and_all_columns(spark, folder):
    docs = spark.createDataFrame(ROWS, DOCUMENTS).withColumns({name: F.lit(f"own {name}") for name in CLASHING})
    docs.write.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [*DOCUMENTS.replace(" long", "").replace(" string", "").split(", "), *CLASHING]
        rows = docs.collect()
        assert all(row[column] == f"own {column}" for row in rows for column in CLASHING)
        kept[name] = {(row.doc_id, row.text) for row in rows}
    before = {(i, text) for i, text, *_ in ROWS}
    assert before - kept["identify_language"] == {(5, None), (6, ""), (7, "12 !")}
    assert kept["identify_language"] - kept["drop_near_duplicates"] == {ROWS[1][:2]}
    assert kept["drop_near_duplicates"] - kept["drop_benchmark_passages"] == {ROWS[2][:2]}
    assert kept["mix_sources"] == kept["drop_benchmark_passages"]
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == {i for i, _ in kept["mix_sources"]}


def test_pipeline_without_documents(spark, folder):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_operators_ignore_clashing_columns(spark):
    plain = spark.createDataFrame(ROWS[:-2], DOCUMENTS)
    wide = plain.withColumns({name: F.lit("own") for name in CLASHING})
    for operator in (near_duplicates, remove_repeats, find_licenses, lambda docs: fingerprints(docs, ["doc_id"])):
        assert sorted(map(str, operator(wide).collect())) == sorted(map(str, operator(plain).collect()))
    found = {row.doc_id: (row.secrets, row.kinds) for row in find_secrets(wide).collect()}
    assert found == {row.doc_id: (row.secrets, "own") for row in find_secrets(plain).collect()}


def test_passages_are_cut_out_of_documents_below_the_limit(spark, benchmark):
    docs = spark.createDataFrame([*ROWS, (11, "é " * 400 + ITEM, "en", "web")], DOCUMENTS)
    cut = {(row.doc_id, row.text) for row in cut_passages(docs, benchmark).collect()}
    expected = {(row.doc_id, row.text and row.text.replace(ITEM + ", ", "").replace(ITEM, "")) for row in remove_contaminated(docs, benchmark).collect()}
    assert cut == expected and (11, "é " * 400) in cut and ROWS[2][0] not in {i for i, _ in cut}
