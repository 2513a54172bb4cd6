"""Token numbers of prefixes and whitened embeddings against direct calculations. All rows are made up for the tests."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkbars.llm import jobs
from sparkbars.llm.jobs import tokenizer_file
from sparkbars.llm.token_counts import PrefixCounter, add_prefix_tokens, chars_within, n_tokens
from sparkbars.llm.whitening import cross_products, fit_whitening, whiten

BYTES = "byte_bpe_50k.json"
PARTS = [*"aeinst  \n\t'rvldm.!?1234é中　\x1c\x85🎉", "'re", "'ll", "hello", " the", "<|endoftext|>", "<|endo", "----", "    "]


def test_tokens_of_every_prefix():
    tokenizer, counter, draw = Tokenizer.from_file(tokenizer_file(BYTES)), PrefixCounter(tokenizer_file(BYTES)), random.Random(5)
    texts = ["", "I'll  they're don't  'tis \n\n 'll", "a" * 300, " " * 200 + "x", "<|endoftext|>" * 3]
    for text in [*texts, *("".join(draw.choices(PARTS, k=draw.randint(1, 25))) for _ in range(600))]:
        prefixes = [text[: n + 1] for n in range(len(text))]
        expected = [len(found.ids) for found in tokenizer.encode_batch(prefixes, add_special_tokens=False)]
        assert counter.count(text).tolist() == expected, text


def test_questions_of_length(spark):
    long = "Some words, again and again. " * 4000
    rows = [(1, "One two three", 7), (1, "One two three", 7), (None, None, 8), (2, "", None), (3, long, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Prefix_Tokens int")
    counted = add_prefix_tokens(docs, tokenizer_file(BYTES), ["doc_id", "text"])
    found = counted.select("doc_id", n_tokens(), n_tokens(F.lit(4)), chars_within(2), "text").collect()
    assert [tuple(row)[:4] for row in found][:4] == [(1, 3, 2, 7), (1, 3, 2, 7), (None, 0, 0, 0), (2, 0, 0, 0)]
    assert found[4][1] == len(Tokenizer.from_file(tokenizer_file(BYTES)).encode(long, add_special_tokens=False).ids)
    assert add_prefix_tokens(docs, tokenizer_file(BYTES)).columns == ["doc_id", "text", "prefix_tokens"]
    assert add_prefix_tokens(docs.limit(0), tokenizer_file(BYTES)).collect() == []


@pytest.mark.parametrize("scale", [3, 1000, 2**50])
def test_bit_planes_give_exact_products(scale):
    values = np.random.default_rng(scale).integers(-scale, scale, (130, 5))
    sums, products = cross_products(values)
    exact = values.astype(object)
    assert (sums == exact.sum(axis=0)).all() and (products == np.triu(exact.T @ exact)).all()


def test_whitening(spark, tmp_path):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(300, 20)) @ draw.normal(size=(20, 20)) / 8).astype(np.float32).astype(float).tolist()
    odd = [None, [], [1.0], [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf"), *vectors[0][1:]], [1e30, *vectors[0][1:]]]
    rows = [(i, vector, 5) for i, vector in enumerate([*vectors, *vectors[:40], *odd])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation int").repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(64 * np.array(vectors)) + 1_000_000
    assert sorted(found.vec_id) == sorted(i for i in range(340) for _ in range(16)) and set(found.n) == {300}
    sums = [int(total) for total in x.sum(axis=0)]
    assert found.groupby("vec_id").deviation.first()[7] == sum((300 * int(a) - b) ** 2 for a, b in zip(x[7], sums))
    places = found[found.vec_id < 300].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.cov(places.T, bias=True) - np.eye(16)).max() < 1e-9 and found.identity_error.max() < 1e-9
    variances = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(found.groupby("component").explained.first(), variances[:16] / variances.sum(), rtol=1e-9)


def test_embeddings_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        table = spark.createDataFrame(rows, schema)
        assert sum(len(row.whitened) for row in whiten(table, fit_whitening(table)).collect()) == 0
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0]), (2, [1.0, 2.0])], schema)
    model = fit_whitening(table)
    assert model.n == 2 and Fraction(model.variances[0]) == 32**2 and sorted(abs(r.whitened[0]) for r in whiten(table, model).collect()) == [1, 1, 1]
