"""Spelling variants, shards, periodic runs, encoders and close copies against brute-force versions.

All texts here are made up for the tests.
"""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickscope.llm import packing, pieces, runs, sharding, shingle_join, toxicity, variants


def near(a, b):
    """Whether exactly one letter is inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_variants(counts):
    best, number = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(w, word)]
        form = min(others, key=lambda w: (-counts[w], w), default=None)
        best[word] = form if form and counts[form] >= 2 * n else None
        number[word] = len(others)

    def root(word):
        return root(best[word]) if best[word] else word

    return {(w, best[w], root(w), n, number[w], counts.get(best[w])) for w, n in counts.items()}


@pytest.mark.parametrize("part_words", [200_000, 40])
def test_variants_equal_brute_force(spark, monkeypatch, part_words):
    monkeypatch.setattr(variants, "PART_WORDS", part_words)
    rng = random.Random(part_words)
    counts = {"".join(rng.choices("aabé", k=rng.randrange(1, 7))): rng.choice([1, 1, 2, 3, 5, 8, 8, 40, 90])
              for _ in range(260)}
    counts |= {"x" * 3000: 4, "x" * 3001: 8, "x" * 1500 + "y" + "x" * 1500: 17}
    words = spark.createDataFrame(list(counts.items()), "word string, n int")
    assert {tuple(r) for r in variants.group_variants(words).collect()} == brute_variants(counts)


def test_word_counts_cover_whole_texts(spark):
    texts = ["Hello, hello HELLO wor1d", None, "", "hello " * 20_000, "Été ÉTÉS étés ÉTÉS", "abc abc abc abc"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "n long, text string, word string")
    assert dict(map(tuple, variants.count_words(docs).collect())) == {"hello": 20_003}
    assert dict(map(tuple, variants.count_words(docs, 4, 2).collect())) == {"hello": 20_003, "ÉtÉs": 2}
    assert variants.group_variants(variants.count_words(docs.limit(0))).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation_reaches_every_position_once(size):
    numbers = np.arange(size)
    permutation = sharding.Permutation(size, seed=3)
    shuffled = permutation.forward(numbers)
    assert sorted(shuffled) == list(numbers)
    assert (permutation.back(shuffled) == numbers).all()
    if size > 100:
        assert abs(np.corrcoef(numbers, shuffled)[0, 1]) < 0.15
        assert (sharding.Permutation(size, seed=4).forward(numbers) != shuffled).any()


def test_shards_are_equal_and_reproducible(spark):
    rows = [(i * 7, f"text {i}", -1) for i in range(1003)] + [(7, "text 1", -1), (None, None, -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    out = sharding.shard_rows(docs, shards=8, ties=("text",)).collect()
    assert len(out) == len(rows)
    sizes = Counter(r.shard for r in out)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(size))
    position = sharding.Permutation(len(rows), 1).forward(np.array([r.row_number for r in out]))
    assert [(p % 8, p // 8) for p in position.tolist()] == [(r.shard, r.slot) for r in out]
    again = sharding.shard_rows(docs.repartition(5), shards=8, ties=("text",)).collect()
    assert Counter(again) == Counter(out)
    assert sharding.shard_rows(docs.limit(0)).count() == 0


def brute_runs(words):
    n, out = len(words), []
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            run = words[start:i + q]
            smallest = not any(run[r:] == run[:-r] for r in range(1, q))
            if i > start and len(run) >= max(24, 3 * q) and smallest:
                out.append((start, len(run), q))
            i += i == start
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    rng, texts = random.Random(5), [None, "", " \t\n", "one", "so " * 23, "so " * 24, "a b " * 30_000]
    for _ in range(150):
        words = []
        while len(words) < rng.randrange(20, 250):
            block = [rng.choice("abcdefgh"[:rng.randrange(1, 8)]) for _ in range(rng.randrange(1, 15))]
            words += (block * rng.randrange(1, 9))[:rng.randrange(1, 90)]
        texts.append("  ".join(words))
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, runs int")
    found = Counter()
    for r in runs.collapse_runs(docs).collect():
        found[r.doc_id, tuple(map(tuple, r.runs)), r.collapsed] += 1
    wanted = Counter()
    for i, text in enumerate(texts):
        words = (text or "").split()
        own = brute_runs(words) if len(words) < 1000 else [(0, 60_000, 2)]
        gone = {w for start, length, period in own for w in range(start + period, start + length)}
        wanted[i // 2, tuple(own), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    assert found == wanted and sum(len(k[1]) for k in wanted) > 50
    assert runs.collapse_runs(docs.limit(0)).count() == 0


def test_summary_names_the_run_with_most_periods(spark):
    text = " ".join(["a b c"] * 9 + ["d"] + ["e f"] * 13 + ["g"])
    docs = spark.createDataFrame([(1, text), (2, "none here")], "doc_id long, text string")
    top, none = runs.summarise_runs(runs.collapse_runs(docs)).orderBy("doc_id").collect()
    assert tuple(top)[:6] == (1, 2, 28, 26, 2, 13_000)
    assert tuple(none)[:6] == (2, 0, None, None, None, None)
    assert none.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_special_tokens_are_told_by_case():
    vocabulary = packing.read_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    texts = ["<|ENDOFTEXT|>", "<|endoftext|>", "a<|EndOfText|>, b", "x<|startoftext|>y, Z.", "", "Plain WORDS, here."]
    ids, starts = packing.encode_words(pa.array(texts), vocabulary)
    for text, low, high in zip(texts, starts, starts[1:]):
        assert ids[low:high].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    with pytest.raises(ValueError, match="must ignore case"):
        packing.encode_words(pa.array(["a"]), vocabulary.replace('{"type":"Lowercase"}', '{"type":"NFC"}')
                             .replace('{\n        "type": "Lowercase"\n      }', '{"type": "NFC"}'))


def test_shared_agenda_equals_the_library():
    codec = pieces.codec_of(pieces.read_model())
    rng = random.Random(1)
    texts = ["", "a" * 70, "aaaa" * 2000, "▁▁ a", "<s> </s> <unk>", "\x00\x01", "mixed " + "é中😀" * 30]
    texts += ["".join(rng.choices("abcdehlorst  éß中😀▁\t\n'", k=rng.randrange(1, 120))) for _ in range(500)]
    for text, raw in zip(texts, codec.encode(texts), strict=True):
        own = np.frombuffer(raw, "<u4").tolist()
        assert own == codec.library.encode(text, add_bos=True, add_eos=True)
        assert codec.decode([raw])[0] == codec.library.decode(own)


def test_close_copies_are_linked_whatever_their_ids(spark):
    # Two pairs of near copies whose ids have equal 40-bit hash sums, and the same texts under other ids.
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(list("abcdefghijklmnop"), 60)) for _ in range(2)]
    texts = [t + end for t in texts for end in ("", " more")]
    for ids in ((6402736, 6402737, 22378362, 22378363), (1, 2, 3, 4)):
        docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
        found = {r.doc_id: r.component_id for r in shingle_join.link_documents(docs).collect()}
        assert found == {ids[0]: ids[0], ids[1]: ids[0], ids[2]: ids[2], ids[3]: ids[2]}


def test_signatures_take_little_more_room_than_their_bits():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 1 << 63, 16_000, np.uint64)) for _ in range(400)]
    sets[7] = np.unique(np.concatenate([sets[250][:15_000], sets[7][:100]]))
    sizes = np.array([len(s) for s in sets])
    tracemalloc.start()
    tree = shingle_join.SignatureTree(sets, sizes)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert tree.levels[0][2].nbytes == 400 * 65_536 // 8
    assert most < 4 * tree.levels[0][2].nbytes
    assert tree.links(np.arange(400)) == [(7, 250)]


def test_fingerprints_are_made_of_few_texts_at_a_time():
    texts = [" ".join(f"w{(i * 7919 + j) % 5000}" for j in range(2000)) for i in range(700)]
    batch = pa.record_batch({"doc_id": pa.array(range(700), pa.int64()), "text": texts})
    tracemalloc.start()
    rows = sum(len(made) for made in shingle_join._fingerprints(iter([batch])))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert rows == 700
    assert most < 4 * batch.nbytes


def test_packed_texts_need_one_python_step(spark, monkeypatch):
    plans = []
    write = shingle_join.write_scratch

    def watched(table, label):
        plans.append(table._jdf.queryExecution().optimizedPlan().toString())
        return write(table, label)

    monkeypatch.setattr(shingle_join, "write_scratch", watched)
    text = " ".join(f"word{i}" for i in range(100))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "else"), (None, text), (4, None)],
                                 "doc_id long, text string")
    found = {tuple(r) for r in shingle_join.link_documents(docs).select("doc_id", "component_id").collect()}
    assert found == {(1, 1), (2, 1), (3, 3), (None, None), (4, 4)}
    assert any("MapInArrow" in plan for plan in plans)
    assert not any("ArrowEvalPython" in plan for plan in plans)


@pytest.mark.parametrize("extra, linked", [(0, True), (1, False)])
def test_long_texts_at_the_very_limit(spark, extra, linked):
    # 300,000 shared shingles; with 100,000 others the similarity is exactly 0.75.
    shared, own = [f"w{i}" for i in range(300_004)], [f"x{i}" for i in range(100_000 + extra)]
    docs = spark.createDataFrame([(1, " ".join(shared)), (2, " ".join(shared + own))], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.link_documents(docs).collect()}
    assert found == {1: 1, 2: 1 if linked else 2}


def test_pairs_of_neutral_terms_are_learned(spark):
    # Of two made-up words, both or neither make a text toxic; each word alone says nothing.
    rng = np.random.default_rng(8)
    rows = []
    for i in range(1600):
        one, other = i % 2, i // 2 % 2
        text = " ".join([*rng.choice(list("abcdefghijkl"), 12), *["zorp"] * one, *["quib"] * other])
        rows.append((i, text, int(one == other), 0))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    score = toxicity.toxicity_scorer(toxicity.fit_toxicity(table, table.where("doc_id < 1200")))
    held = table.where("doc_id >= 1200").select("toxic", score("text").alias("s")).collect()
    assert sum((r.s >= 0.5) == r.toxic for r in held) >= 0.97 * len(held)
