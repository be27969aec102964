"""Each corpus operator against a plain statement of its result, on small made-up texts.

The texts include nulls, empty and white-space-only ones, copies, near copies,
repeated rows and one very long document. Operators also run on an empty
table and on one with extra columns whose names they use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tillstar.llm import (
    bloom, bpe, exact_dedup, language_id, line_dedup, ngram_join, packing, quality_net, quality_rules, substring_dedup, suffix_dedup,
)
from tillstar.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


def made_up_texts() -> list[tuple[int, str | None]]:
    """Random prose with the repetitions that the operators look for."""
    chance = random.Random(5)
    vocabulary = ["".join(chance.choice("abcdeéßño") for _ in range(chance.randint(2, 7))) for _ in range(900)]

    def prose(n: int) -> str:
        return " ".join(chance.choice(vocabulary) + chance.choice(["", "", "", ",", ".\n"]) for _ in range(n))

    base, passage, line = prose(160), prose(90), prose(12).replace("\n", " ")
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "one  two", "one two", base, base, base.upper(), base.replace(" ", "\n")]
    for _ in range(8):
        changed = base.split(" ")
        for _ in range(chance.randint(1, 6)):
            changed[chance.randrange(len(changed))] = chance.choice(vocabulary)
        texts.append(" ".join(changed))
    texts += [prose(60) + " " + passage + " " + prose(40) for _ in range(3)]
    texts += [f"{prose(20)}\n  {line}\t\n{prose(20)}" for _ in range(7)] + [passage + passage, "ab " * 400, "x" * 1500]
    texts += [prose(12_000), prose(300) + " 　 \x1c<|endoftext|> İΣ 中 ٣"]
    order = list(range(len(texts)))
    chance.shuffle(order)
    return [(10 * i, texts[i]) for i in order]


@pytest.fixture(scope="module")
def texts():
    return dict(made_up_texts())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


def rows(df, *columns) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def test_exact_duplicates(docs, texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    expected = {i: (min(groups[t]), len(groups[t]), min(groups[t]) == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in plain.items()}
    assert rows(exact_dedup.find_duplicates(docs), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def test_a_filter_too_small_for_its_keys_changes_nothing(docs):
    small = exact_dedup.find_duplicates(docs, filter_bits=1024)
    assert sorted(small.collect()) == sorted(exact_dedup.find_duplicates(docs).collect())


def test_repeated_lines(docs, texts):
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert rows(line_dedup.drop_repeated_lines(docs), "doc_id", "text", "n_lines", "n_dropped") == expected
    assert any(n for *_, n in expected.values())


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        words = WORDS.findall(texts[i] or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        expected[i] = (" ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    assert rows(substring_dedup.drop_repeated_passages(docs), "doc_id", "text", "n_words", "n_removed") == expected


def test_repeated_strings(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    found = Counter(d[k : k + 400] for d in data.values() for k in range(len(d) - 399))
    expected = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - 399):
            if found[d[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(d, gone) if not g)
        expected[i] = (kept, len(d), sum(gone), len(re.findall(b"\1+", gone)))
    got = rows(suffix_dedup.drop_repeated_strings(docs), "doc_id", "kept", "n_bytes", "n_removed", "n_spans")
    assert {i: (bytes(k), *n) for i, (k, *n) in got.items()} == expected


def _similar(a: frozenset, b: frozenset) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


@pytest.mark.parametrize("part", [4096, 3])
def test_near_duplicates(docs, texts, part, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART", part)
    sets = {}
    for i, t in texts.items():
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = frozenset(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1))))
    component = {i: i for i in sets}
    for _ in sets:
        component = {i: min([component[i], *(component[j] for j in sets if _similar(sets[i], sets[j]))]) for i in sets}
    got = rows(ngram_join.near_duplicates(docs), "doc_id", "n_shingles", "component_id")
    assert got == {i: (len(s), component[i]) for i, s in sets.items()}


def test_near_duplicates_that_mostly_hold_a_frequent_passage(spark):
    passage, texts = [f"t{i}" for i in range(22)], []
    for i in range(300):
        first = " ".join([*passage, f"a{i}", f"b{i}"])
        texts += [(2 * i, first), (2 * i + 1, f"{first} c{i} d{i} e{i} f{i}")]
    # The shorter texts share 18 of 22 shingles with each other, and 20 of 24 with the longer ones that continue them.
    found = ngram_join.near_duplicates(spark.createDataFrame(texts, SCHEMA))
    assert [r.doc_id for r in found.filter("component_id <> 0").collect()] == []


def python_steps(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("MapInArrow ")


def test_filling_a_filter_takes_no_second_python_worker(docs, monkeypatch):
    steps, seen = [], bloom.seen
    monkeypatch.setattr(bloom, "seen", lambda keys, *bits: steps.append(python_steps(keys)) or seen(keys, *bits))
    ngram_join.near_duplicates(docs)
    assert steps == [0, 0, 0]


def test_texts_are_cut_and_decoded_in_one_python_step(docs):
    assert python_steps(suffix_dedup.clean_texts(docs)) == 1


def python_workers(df) -> int:
    """The most Python steps that follow each other without a shuffle; each has a worker of its own."""
    above, most = [], 0
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        above = [(d, n) for d, n in above if d < depth]
        node = line[depth:].split(" ")[0]
        n = 0 if node.endswith("Exchange") else (above[-1][1] if above else 0) + (node in ("MapInArrow", "ArrowEvalPython"))
        above.append((depth, n))
        most = max(most, n)
    return most


@pytest.mark.parametrize("remove", [suffix_dedup.clean_texts, suffix_dedup.drop_repeated_strings])
def test_a_task_that_cuts_texts_has_one_python_worker(docs, remove):
    assert python_workers(remove(docs)) == 1


def test_long_sets_become_candidates_only_if_they_may_be_similar():
    chance = np.random.default_rng(5)
    full = [chance.integers(0, 1 << 63, n, np.uint64) for n in (40, 500, 530, 3000, 3100, 20_000, 20_500)]
    # Each set with one that shares just enough of it, across steps in the number of bins too.
    sets = full + [np.append(s[: -(-9 * len(s) // 10)], chance.integers(0, 1 << 63, len(s) // 10, np.uint64)) for s in full]
    sets += [s[: -(-4 * len(s) // 5)] for s in full]
    size = np.array([len(s) for s in sets])
    histograms = ngram_join.Histograms(size, pa.array([ngram_join._histogram(s, n) for s, n in zip(sets, ngram_join._bins(size).tolist())]))
    a, b = (x.ravel() for x in np.indices((len(sets), len(sets))))
    similar = np.array([5 * len(np.intersect1d(sets[i], sets[j])) >= 4 * len(np.union1d(sets[i], sets[j])) for i, j in zip(a, b)])
    found = histograms.may_be_similar(a, b)
    assert found[similar].all() and similar.sum() > 3 * len(full)
    assert not found[(a % len(full) != b % len(full)) & (size[a] > 400)].any()


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    found = rows(connected_components(spark.createDataFrame([*chain, *star, (7, 7)], "a long, b long")), "node", "root")
    assert found == {i: (0,) for i in range(41)} | {i: (100,) for i in range(100, 130)}


def test_quality_measures(docs, texts):
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    expected = {}
    for i, t in texts.items():
        words = WORDS.findall(t or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if WORDS.search(x)]
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered))
    assert rows(quality_rules.measure(docs), *names) == expected


@pytest.mark.parametrize("gap", [" ", "\n", "\t", "\r\n", " " * 60])
def test_white_space_between_words_does_not_change_the_verdict(spark, gap):
    names = ["".join(chr(97 + (7 * i + j * j) % 26) for j in range(5)) + "aeiou"[i % 5] * (i // 26 + 1) for i in range(60)]
    texts = [(1, gap.join([*names, "NATO", "5%"])), (2, gap.join([*names, *["%"] * 30])), (3, gap.join(n * 12 for n in names))]
    docs = spark.createDataFrame(texts, SCHEMA)
    assert [r.doc_id for r in quality_rules.keep_good(docs).collect()] == [1]
    measured = quality_rules.measure(docs).filter(quality_rules.style_verdict(docs).isNull())
    assert [r.doc_id for r in measured.collect()] == [1]


def test_rule_order_does_not_change_the_verdict(docs, monkeypatch):
    kept = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    monkeypatch.setattr(quality_rules, "cascade_order", lambda _, rules: sorted(rules, reverse=True))
    assert kept == {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    assert 0 < len(kept) < docs.count()


def test_tokens_match_the_library_and_decode(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    tokens = bpe.encode(docs, path)
    assert rows(tokens, "doc_id", "ids") == {i: (library.encode(t or "", add_special_tokens=False).ids,) for i, t in texts.items()}
    assert rows(bpe.decode(tokens, path), "doc_id", "text") == {i: (t or "",) for i, t in texts.items()}


def test_sequences_hold_every_piece_without_gaps(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    lengths = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    packed = packing.pack_documents(docs, path, capacity=1024).collect()
    expected = sorted((i, k, k * 1024, min(1024, n - k * 1024)) for i, n in lengths.items() for k in range(-(-n // 1024)))
    assert sorted((r.doc_id, r.piece, r.start, r.length) for r in packed) == expected
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        filled = 0
        for offset, length in sorted(pieces):
            assert offset == filled
            filled += length
        assert filled <= 1024
    plain = packing.Packing([length for *_, length in expected], 1024)
    plain.best_fit(sorted(range(len(expected)), key=plain.lengths.__getitem__, reverse=True))
    assert len(sequences) <= len(plain.bins)


def test_shards_leave_no_part_filled_sequences_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 256)
    lengths = [3 + i * i % 11 for i in range(1500)]
    packed = packing.pack(spark.createDataFrame(list(enumerate(lengths)), "id long, length long"), capacity=64).collect()
    assert sorted((r.id, r.length) for r in packed) == list(enumerate(lengths))
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) == -(-sum(lengths) // 64)


def test_evolution_improves_on_best_fit():
    chance = random.Random(3)
    lengths = [chance.randint(250, 500) for _ in range(400)]
    single = packing.Packing(lengths, 1000)
    single.best_fit(sorted(range(400), key=lengths.__getitem__, reverse=True))
    evolved = packing.evolve(lengths, 1000, 1)
    assert evolved.quality() <= single.quality()
    assert sorted(p for pieces in evolved.bins for p in pieces) == list(range(400))


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language_id.identify(docs).join(docs.select("doc_id", "lang"), "doc_id")
    from tillstar.llm.learning import held_out

    right = found.filter(held_out(F.col("doc_id"))).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_quality_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    from tillstar.llm.learning import held_out

    found = quality_net.score(docs, labels).join(labels, "doc_id").filter(held_out(F.col("doc_id")))
    right = found.groupBy("label").agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("label")).cast("int"))).collect()
    assert all(share >= 0.9 for _, share in right)


@pytest.mark.parametrize("operator", [
    exact_dedup.drop_duplicates, ngram_join.drop_near_duplicates, suffix_dedup.clean_texts, quality_rules.keep_good,
])
def test_filters_keep_columns_with_clashing_names(docs, operator):
    extra = ("row", "digest", "suspect", "spans", "kept", "dropped", "found", "words")
    wide = docs.select(*[F.lit(c).alias(c) for c in extra], "text", "doc_id")
    out = operator(wide)
    assert out.columns == wide.columns
    assert {tuple(r[:len(extra)]) for r in out.collect()} == {extra}


def test_repeated_rows_leave_one(docs):
    twice = docs.unionByName(docs)
    assert exact_dedup.drop_duplicates(twice).count() == exact_dedup.drop_duplicates(docs).count()


@pytest.mark.parametrize("operator", [
    exact_dedup.find_duplicates, exact_dedup.drop_duplicates, line_dedup.drop_repeated_lines, ngram_join.near_duplicates,
    substring_dedup.drop_repeated_passages, suffix_dedup.drop_repeated_strings, quality_rules.keep_good,
    lambda d: language_id.identify(d.withColumn("lang", F.lit("en"))),
    lambda d: quality_net.score(d, d.select("doc_id", F.lit(1).alias("label"))),
    lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_texts_are_learned_from(spark):
    long = {"en": "the cat and the dog went to the house of the king ", "de": "der hund und die katze gingen in das haus des königs "}
    docs = spark.createDataFrame([(i, t * 450, lang) for i in range(40) for lang, t in [[*long.items()][i % 2]]], f"{SCHEMA}, lang string")
    assert all(r.lang == r.lang_pred for r in language_id.identify(docs).join(docs.select("doc_id", "lang"), "doc_id").collect())
    labels = docs.selectExpr("doc_id", "cast(lang = 'en' as int) as label")
    assert len({round(r.score, 3) for r in quality_net.score(docs, labels).collect()}) > 1


def test_pieces_of_white_space_and_special_tokens(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["\xa0", "\u3000 \x85", "", None, "<|endoftext|>\xa0", "a\xa0b <|endoftext|>"]
    for part in (texts, texts[:1]):
        packed = packing.pack_documents(spark.createDataFrame([*enumerate(part)], SCHEMA).coalesce(1), path).collect()
        ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(part)}
        expected = {i: (len(x), zlib.crc32(b"".join(n.to_bytes(4, "little") for n in x))) for i, x in ids.items()}
        assert {r.doc_id: (r.length, r.ids_crc32) for r in packed} == expected
