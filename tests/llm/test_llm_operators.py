"""Each operator against a brute-force version, an exact round trip or planted cases.

All texts here are made up for the tests.
"""

import math
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from clickscope.llm import (katz, language, line_rules, neighbours, packing, pieces, quality, shingle_join,
                            site_lines, toxicity)

WORDS = [a + b for a in "ba do ke li mu ra so ti".split() for b in "n l r s".split()]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, ids string, n int"


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def table(spark, texts, schema=SCHEMA):
    """Rows with columns that clash with names the operators use; the last two rows are odd ones."""
    rows = [(i, t, "xx" if i % 2 else "yy", f"s{i % 12}", len(t or ""), 1, "x", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, "no id here", None, None, None, None, None, None)], schema)


@pytest.fixture(scope="module")
def odd(spark):
    long = prose(9, 30_000)
    return table(spark, [None, "", " \t\n ", "One,  two\n\ntwo", "é中😀 ▁x  ", long, long, prose(1, 40), prose(2, 3)])


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_keeps_every_id_once(spark, odd, empty):
    vocabulary = packing.read_vocabulary()
    rows = packing.pack_documents(spark, odd, vocabulary, window=64).collect()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(vocabulary)
    wanted = Counter()
    for r in odd.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [packing.END_ID]
        wanted.update((r.doc_id, at, i) for at, i in enumerate(ids))
    found = Counter((r.doc_id, r.start + at, int(i)) for r in rows for at, i in enumerate(np.frombuffer(r.ids, "<u2")))
    assert found == wanted
    taken = Counter((r.sequence_id, r.offset + i) for r in rows for i in range(r.length))
    assert max(taken.values()) == 1 and max(at for _, at in taken) < 64
    assert packing.pack_documents(spark, empty, vocabulary).count() == 0


def test_window_plan_is_best_fit_decreasing():
    rng = np.random.default_rng(4)
    for _ in range(30):
        sizes = sorted(rng.integers(1, 33, 60).tolist(), reverse=True)
        rooms = []
        for s in sizes:
            fits = [r for r in rooms if r >= s]
            rooms.remove(min(fits)) if fits else None
            rooms.append((min(fits) if fits else 32) - s)
        runs = packing.plan_windows(Counter(sizes), 32)
        assert max(first for _, _, first, _, _ in runs) < len(rooms)


def test_piece_codec_equals_the_library(odd, empty):
    model = pieces.read_model()
    rows = pieces.piece_round_trip(odd, model).join(odd.select("doc_id", "text").distinct(), "doc_id")
    assert all(r[0] for r in rows.select(pieces.library_check(model)("text", "ids")).collect())
    assert pieces.piece_round_trip(empty, model).count() == 0


def test_line_counts_and_depleted_documents(spark, odd, empty):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\f\v")]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)

    texts = {r.doc_id: r.text for r in odd.collect()}
    rows = line_rules.judge_documents(odd).collect()
    assert len(rows) == odd.count()
    assert all((r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id]) for r in rows)
    menu = prose(5, 12)
    docs = spark.createDataFrame([(i, "a", menu if i < 5 else menu + "\n" + prose(100 + i, 30)) for i in range(10)],
                                 "doc_id long, source string, text string")
    kept = {r.doc_id: r.kept for r in line_rules.judge_documents(docs, max_documents=3).collect()}
    assert [i for i in range(10) if not kept[i]] == [1, 2, 3, 4]
    assert line_rules.judge_documents(empty).count() == 0


def test_shingle_join_equals_brute_force(spark, odd, empty, monkeypatch):
    monkeypatch.setattr(shingle_join, "GROUP_SIZE", 5)  # so that groups are dealt into parts
    texts = []
    for i in range(8):
        base = prose(100 + i, 60).split()
        for k in range(6):
            texts.append(" ".join(base[:k] + ["changed"] * (k % 3) + base[k:]))
    docs = table(spark, [*texts, None, "", "Two words", "two WORDS"])
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        w = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    own = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    own[a] = own[b] = min(own[a], own[b])
    found = {r.doc_id: r.component_id for r in shingle_join.link_documents(docs).collect()}
    assert found.pop(None) is None and found == own
    assert shingle_join.link_documents(empty).count() == 0


def test_neighbours_reach_recall(spark):
    x = np.random.default_rng(1).normal(size=(1500, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0")).collect()
    hits = 0
    for q in range(0, 1500, 20):
        scores = x.astype(float) @ x[q].astype(float)
        scores[q] = -np.inf
        mine = [r for r in found if r.query_id == q]
        assert sorted(r.rank for r in mine) == list(range(1, 21))
        hits += len({r.vec_id for r in mine} & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 75 * 20
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_widespread_lines_go_and_copies_stay(spark, odd, empty):
    texts = [f"{prose(i, 30)}\nAll rights reserved" for i in range(12)] + [prose(50, 20)] * 12
    rows = {r.doc_id: r for r in site_lines.remove_spread_lines(table(spark, texts)).collect()}
    assert all(rows[i].text == prose(i, 30) and rows[i].removed_lines == 1 for i in range(12))
    assert all(rows[i].text == texts[i] for i in range(12, 24))
    notice = "All rights reserved. " * 20
    mostly = [f"{prose(i, 3)}\n{notice}" for i in range(12)] + [f"{notice}\n \t\n"]
    rows = {r.doc_id: r for r in site_lines.remove_spread_lines(table(spark, mostly)).collect()}
    assert all(rows[i].text == prose(i, 3) and rows[i].removed_lines == 1 for i in range(12))
    assert rows[12].text == mostly[12] and rows[12].removed_lines == 0
    assert site_lines.remove_spread_lines(odd).count() == odd.count()
    assert site_lines.remove_spread_lines(empty).count() == 0


def test_language_profiles_tell_languages_apart(spark, odd, empty):
    texts = [("wick zorp quax " if i % 2 else "lumi sano reli ") * (1 + i % 5) for i in range(20)]
    predict = language.language_predictor(language.learn_prototypes(table(spark, texts)))
    rows = table(spark, texts).select("doc_id", "lang", predict("text").alias("p")).where("lang is not null").collect()
    assert all(r.p.lang_pred == r.lang for r in rows)
    blank = odd.where("doc_id < 3").select(predict("text").alias("p")).collect()
    assert {(r.p.lang_pred, r.p.score) for r in blank} == {("und", 0.0)}
    assert language.learn_prototypes(empty) == {}


def test_katz_scores(spark, odd, empty, monkeypatch):
    monkeypatch.setattr(katz, "MIN_SHARE", 0.02)  # so that some words stay outside the core
    docs = table(spark, ["of the " * 3 + prose(i, 50) + f" rare{i // 2}" for i in range(30)])
    model, tables = katz.fit_katz(docs)
    counts = Counter(w for r in docs.collect() for w in [*r.text.split(), None])
    total = sum(counts.values())
    for r in katz.score_texts(docs, model, tables, "doc_id", "text").collect():
        tokens = [*r.text.split(), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert r.n_tokens == r.n_known == len(tokens) and r.train_tokens == total
        assert r.base_score == pytest.approx(base) and r.score < 0
    # What follows any word, in the core or not, has probabilities that add up to 1 over seen and unseen words.
    left = katz.discounted(np.array([n for n in counts.values()]), model.word_left).sum() / total
    assert left + model.unseen * len(counts) == pytest.approx(1)
    pairs = Counter(p for r in docs.collect() for p in zip([None, *r.text.split()], [*r.text.split(), None]))
    pair_left = katz.discounts(Counter(pairs.values()))
    single = {w: float(model.word_probability(np.array([n]))[0]) for w, n in counts.items()}
    chance = {p: float(katz.discounted(np.array([n]), pair_left)[0]) / counts[p[0]] for p, n in pairs.items()}
    backoff = {w: (1 - sum(c for p, c in chance.items() if p[0] == w)) / (1 - sum(single[b] for a, b in pairs if a == w))
               for w in counts}
    assert 0 < len(model.words) < len(counts) and 0 < len(model.pairs) < len(pairs)
    new = table(spark, [prose(i, 20) + f" rare{i} unseen rare{i + 1} " + prose(i, 5) for i in range(90, 100)] + ["rare1", "", "rare2 ba"])
    for r in katz.score_texts(docs.union(new), model, tables, "text").collect():
        words = r.text.split()
        wanted = sum(math.log10(chance.get((a, b)) or backoff.get(a, 1) * single.get(b, model.unseen))
                     for a, b in zip([None, *words], [*words, None]))
        assert r.score == pytest.approx(wanted)
    assert katz.score_texts(odd, model, tables, "doc_id").count() == odd.count()
    nothing = katz.fit_katz(empty)
    assert katz.score_texts(odd, *nothing, "doc_id").where("score is null").count() == 0


def test_katz_scores_store_sums_and_not_pairs(spark, monkeypatch):
    # Made-up texts of random words, so that nearly all pairs are rare and looked up.
    rng, sizes, write = np.random.default_rng(4), {"core-scores": 0, "other": 0}, katz.write_scratch
    docs = spark.createDataFrame([(i, " ".join(map(str, rng.integers(0, 3000, 400)))) for i in range(300)], "doc_id long, text string")
    monkeypatch.setattr(katz, "MIN_SHARE", 0.02)
    model, tables = katz.fit_katz(docs)

    def measured(table, label):
        path = write(table, label)
        sizes[label if label in sizes else "other"] += sum(f.stat().st_size for f in Path(path.removeprefix("file:")).glob("*.parquet"))
        return path

    monkeypatch.setattr(katz, "write_scratch", measured)
    assert katz.score_texts(docs, model, tables, "doc_id").count() == 300
    assert 0 < sizes["other"] < sizes["core-scores"] / 4


def test_classifiers_on_held_out_rows(spark, odd, empty):
    texts = [prose(i, 40) + (" zorpling" if i % 3 == 0 else "") if i % 4 else "*** ".join(prose(i, 40).split())
             for i in range(400)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 4 > 0 and i % 3 == 0)) for i in range(300)],
                                   "doc_id long, quality int, toxic int")
    toxic = toxicity.toxicity_scorer(toxicity.fit_toxicity(docs, labels))
    good = quality.quality_scorer(quality.fit_quality(docs, labels))
    for r in docs.where("doc_id >= 300").select("doc_id", toxic("text").alias("t"), good("text").alias("q")).collect():
        assert (r.q >= quality.THRESHOLD) == (r.doc_id % 4 > 0)
        assert (r.t >= toxicity.THRESHOLD) == (r.doc_id % 4 > 0 and r.doc_id % 3 == 0)
    scores = odd.select(toxic("text").alias("t"), good("text").alias("q"))
    assert scores.where("t between 0 and 1 and q between 0 and 1").count() == odd.count()
    nothing = toxicity.toxicity_scorer(toxicity.fit_toxicity(empty, labels.limit(0)))
    assert odd.select(nothing("text").alias("t")).where("t < 0.01").count() == odd.count()


def test_fold_of_a_key(spark):
    from clickscope.llm.text import in_fold
    rows = spark.range(50).select("id", in_fold("id", 5, 0).alias("f")).collect()
    assert all(r.f == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in rows)
