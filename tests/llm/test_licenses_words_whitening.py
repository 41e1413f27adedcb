"""Licence scan, spelling variants and whitening against plain computations on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm.license_scan import NOTICES, PHRASES, scan_licenses
from ledgerflow.llm.spelling_variants import count_words, group_variants, near_pairs, pieces
from ledgerflow.llm.whitening import Spectrum, rank_one_update, whiten

FILLER = ["code", "under", "the", "license", "version", "2", "by", "apache", "mit", "cc", "nc", "Ünder", "x9"]


def _texts() -> list:
    rng = random.Random(7)
    texts = [None, "", " \n", "Under the MIT License", "under the mit", "license", "Apache License,\nVersion 2.0", "CC-BY-NC 4.0; cc by nc"]
    texts += [" ".join(rng.choices(FILLER, k=rng.randint(1, 400))) for _ in range(40)]
    texts += [("word " * 300_000) + "under the mit license"] + [texts[3]] * 3
    return texts


def test_every_place_of_a_phrase_is_found(spark):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "made up", 1) for k, t in enumerate(texts)], "doc_id long, text string, labels string, n_words int")
    got = {r.doc_id: tuple(r)[1:6] for r in scan_licenses(docs).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in found]
        labels = ",".join(sorted({label for _, label in found}))
        assert got[k] == (len(words), len(found), min(starts, default=None), max(starts, default=None), labels)


def test_notices_are_found_with_small_changes(spark):
    rng = random.Random(1)
    rows, want = [], {}
    for k, notice in enumerate(NOTICES):
        words = notice.text.split()
        before = " ".join(rng.choices(["alpha", "beta", "gamma"], k=50))
        rows.append((2 * k, f"{before} {' '.join(words)} {before}"))
        want[2 * k] = notice.label
        # Its words in another order are no notice.
        rng.shuffle(words)
        rows.append((2 * k + 1, " ".join(words)))
    long = NOTICES[4].text.split()
    rows.append((1000, " ".join(long[:9] + ["freely"] + long[9:13] + long[14:])))
    want[1000] = "gpl-3"
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, label in want.items():
        assert label in got[k].labels.split(",") and got[k].score >= 0.7
    assert all(not got[2 * k + 1].labels for k in range(len(NOTICES)))


def test_license_scan_of_an_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_near_words_equal_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(250)}
    table = spark.createDataFrame([(w, 5) for w in words], "word string, n long")
    got = Counter((r.word, r.near) for r in near_pairs(table).collect())
    assert got == Counter((a, b) for a in words for b in words if _one_edit(a, b))


def test_forms_lead_to_their_root(spark):
    counts = {"variants": 700, "variant": 130, "varient": 20, "varints": 5, "ariants": 140, "ariantz": 139, "lonely": 9}
    got = {r.word: tuple(r)[1:] for r in group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert got["varient"] == ("variant", "variants", 20, 1, 130)
    assert got["ariants"] == ("variants", "variants", 140, 2, 700)
    assert got["ariantz"] == (None, "ariantz", 139, 1, None)
    assert got["lonely"] == (None, "lonely", 9, 0, None)
    assert group_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "ÉCOLES Écoles écoles Écolesß short", "abcdef-ABCDEF abcdef1abcdef " * 2, "écoles " * 400_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in count_words(docs).collect()}
    assert got == {"abcdef": 8, "écoles": 400_001}  # É is not folded
    assert "".join(pieces("ab cde fg" * 50, 7)) == "ab cde fg" * 50


def test_rank_one_updates_keep_the_spectrum():
    rng = np.random.default_rng(3)
    for size in (1, 2, 7, 40):
        matrix, values, vectors = np.zeros((size, size)), np.zeros(size), np.eye(size)
        for k in range(3 * size):
            x = rng.normal(size=size) * 10.0 ** rng.integers(-3, 4)
            if k % 3 == 1:
                x[rng.integers(size)] = 0
            if k % 5 == 4:
                x = vectors[:, 0] * 3  # along a known direction
            matrix += np.outer(x, x)
            values, vectors = rank_one_update(values, vectors, x)
            assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-10)
            assert np.allclose(vectors * values @ vectors.T, matrix, atol=1e-10 * matrix.max())


def test_combined_spectra_equal_the_whole():
    x = np.random.default_rng(4).integers(0, 1000, (300, 6))
    whole = Spectrum.empty(6).add(x[:100]).combine(Spectrum.empty(6).add(x[100:101]).add(x[101:]))
    again = Spectrum.unpack(whole.pack(), 6)
    assert again.count == 300 and (again.sums == x.sum(0)).all()
    assert np.allclose(again.values, np.linalg.eigvalsh(np.cov(x.T, bias=True) * 300))


def test_whitening_equals_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(500, 10)) @ rng.normal(size=(10, 10))
    rows = [(k, v.tolist(), "x", 1) for k, v in enumerate(base)]
    odd = [None, [], [1.0] * 9, [float("nan")] * 10, [float("inf")] + [0.0] * 9, [None] + [0.0] * 9, [1e30] * 10]
    rows += [(1000 + k, v, "x", 1) for k, v in enumerate(odd)] + rows[:2]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string, n int").repartition(40)).toPandas()
    x = np.floor(1024 * np.vstack([base, base[:2]])).astype(np.int64) + 100_000
    n, values = len(x), np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert len(got) == 8 * n and set(got.vec_id) == set(range(500))
    assert np.allclose(got[got.vec_id == 7].sort_values("component").explained, values[:8] / values.sum())
    deviation = ((n * x - x.sum(0)) ** 2).sum(1)
    assert all(got[got.vec_id == k].deviation.unique().tolist() == [deviation[k]] for k in range(0, 500, 50))
    wide = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.cov(np.vstack([wide, wide[:2]]).T, bias=True), np.eye(8), atol=1e-8)
    assert got.identity_error.max() < 1e-8


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [[1.0, 2.0], [3.0, 4.0]]])
def test_whitening_without_enough_variance(spark, vectors):
    got = whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()
    assert len(got) == 2 * len(vectors)
    varied = {r.component for r in got if r.whitened is not None}
    assert varied == ({1} if len(vectors) == 2 else set())


def test_long_texts_are_split_between_words(monkeypatch):
    import pyarrow as pa

    from ledgerflow.llm import words as module

    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcÉ", k=rng.randint(1, 40))) for _ in range(400)), "a" * 3000, "a " * 40 + "b" * 500 + " c", " " * 900]
    data = [module.utf8(pa.array([text])) for text in texts]
    whole = [module.words(*d) for d in data]
    monkeypatch.setattr(module, "SLICE_BYTES", 64)
    for want, own in zip(whole, data):
        got = module.words(*own)
        assert (got.hashes == want.hashes).all() and (got.at == want.at).all()
