"""Operators on documents against brute-force versions over small made-up rows."""

import bisect
import hashlib
import os
import random
import re
import time
from array import array
from collections import Counter

import pytest

from demandcast.llm.components import components
from demandcast.llm.exact_dedup import exact_duplicates, without_copies
from demandcast.llm.line_dedup import LineIndex
from demandcast.llm.mixing import mix_sources, source_targets
from demandcast.llm.packing import OpenSequences, pack_documents
from demandcast.llm.simhash import fingerprint, near_duplicates, tree_links
from demandcast.llm.token_files import TokenFile, read_token_files, write_token_files
from demandcast.llm.tokens import WordEncoder
from demandcast.llm.toxicity import FEATURES, fit_toxicity, learned_lexicons, text_features
from demandcast.sources.tables import materialise
from tests.llm.samples import DOCS, LONG, ODD, documents

BLANK = str.maketrans("", "", " \t\n\v\f\r")


def tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    made = Tokenizer.from_file(path)
    made.encode_special_tokens = True
    return path, lambda text: made.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates(odd, empty):
    groups = {}
    for doc_id, text, _ in ODD:
        groups.setdefault((text or "").translate(BLANK), []).append((-len(text or ""), doc_id))
    rows = exact_duplicates(odd, table_bytes=100, bucket_bytes=1000).collect()  # small tables: many partitions and flushes
    assert len(rows) == len(ODD)
    for row in rows:
        text = next(t for i, t, _ in ODD if i == row.doc_id) or ""
        group = groups[text.translate(BLANK)]
        assert (row.keep_id, row.group_size) == (min(group)[1], len(group))
        assert row.text_sha256 == hashlib.sha256(text.translate(BLANK).encode()).hexdigest()
    assert Counter(r.keep_id for r in rows if r.kept) == Counter({r.keep_id: 1 for r in rows})
    assert sorted(r.doc_id for r in without_copies(odd).collect()) == sorted({r.keep_id for r in rows})
    assert exact_duplicates(empty).count() == 0


def test_packing_covers_every_id_once(odd, empty):
    path, encode = tokenizer("byte_bpe_50k.json")
    rows = pack_documents(odd.where("doc_id < 10"), path, size=64, open_sequences=3).collect()
    for doc_id, text, _ in ODD[:9]:
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert b"".join(r.ids for r in own) == array("I", encode(text) + [0]).tobytes()
        assert all(r.length == 64 for r in own[1:]) and [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("name, lower_case_words", [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)])
def test_words_of_letters_alone_go_straight_to_the_model(name, lower_case_words):
    path, encode = tokenizer(name)
    encoder, cut = WordEncoder(path, lower_case_words), []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            cut.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    whole, encoder._tokenizer = encoder._tokenizer, Watched()
    letters = [f"{chr(c)}a {chr(c)}{chr(c)}. b{chr(c)}, don't" for c in range(0x250)]
    texts = ["Plain words, naïve façade.", *letters, "", " \n ", "x1 <|endoftext|> 漢字"]
    assert encoder.encode(texts) == [array("I", encode(text)).tobytes() for text in texts]
    assert "x1" in {text.strip() for text in cut}
    assert not {"plain", "words", "naïve", "façade"} & {text.strip().lower() for text in cut}


def best_fit_decreasing(lengths, size):
    """Number of sequences when all lengths are known at once and any number may stay open."""
    free = []
    for length in sorted(lengths, reverse=True):
        place = bisect.bisect_left(free, length)
        left = (free.pop(place) if place < len(free) else size) - length
        bisect.insort(free, left)
    return len(free)


def test_packing_needs_hardly_more_sequences_than_with_all_documents_known(spark):
    path, _ = tokenizer("byte_bpe_50k.json")
    rng = random.Random(8)
    rows = [(i, "word " * int(rng.lognormvariate(3.5, 1)), "s") for i in range(3000)]
    packed = pack_documents(documents(spark, rows).repartition(12, "doc_id"), path, size=256, open_sequences=64).collect()
    assert len({r.doc_id for r in packed}) == len(rows)
    fewest = best_fit_decreasing([r.length for r in packed], 256)
    assert len({r.sequence_id for r in packed}) <= 1.02 * fewest


def test_tightest_sequence_is_chosen_and_the_fullest_closes_first():
    opened = OpenSequences(10, 2)
    assert not [*opened.place("a", 6), *opened.place("b", 7)]
    assert [*opened.place("c", 3)] == [["b", "c"]]  # fills the tighter one
    assert not [*opened.place("d", 8)]
    assert [*opened.place("e", 9)] == [["d"]]


def test_token_files_hold_all_documents_in_order(spark, odd, empty):
    path, encode = tokenizer("word_bpe_49k.json")
    files = write_token_files(odd, path)
    rows = sorted(read_token_files(spark, files).collect(), key=lambda r: r.start)
    at = 0
    for row, (doc_id, text, _) in zip(rows, sorted(ODD, key=lambda r: r[0]), strict=True):
        ids = array("I", encode(text) + [1])
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, at, len(ids), ids.tobytes())
        at += len(ids)
    one = TokenFile(files[0][0])
    first = int(one.doc_ids[0])
    assert [doc_id for doc_id, _, _ in one.read([first])] == [first] * list(one.doc_ids).count(first)
    assert read_token_files(spark, write_token_files(empty, path)).count() == 0


def test_mix_meets_its_targets(spark, odd, empty):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(1, 40), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(2000)]
    found = mix_sources(documents(spark, rows), slices=8).collect()
    assert sorted(found) == sorted(mix_sources(documents(spark, rows), slices=8).collect())
    source = {i: s for i, _, s in rows}
    targets = {source[r.doc_id]: (r.target, r.source_size) for r in found}
    assert abs(sum(t for t, _ in targets.values()) - sum(s for _, s in targets.values())) < 1e-6 * len(rows)
    for name, (target, size) in targets.items():
        own = [r for r in found if source[r.doc_id] == name]
        assert target <= 3 * size + 1e-6 and abs(sum(r.taken for r in own) - target) <= 20
        assert all(r.taken % r["size"] == 0 and r.taken <= 3 * r["size"] for r in own)
    odd_rows = mix_sources(odd).collect()
    assert len(odd_rows) == len(ODD) and all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", dict((i, t) for i, t, _ in ODD)[r.doc_id] or "")) for r in odd_rows)
    assert mix_sources(empty).count() == 0


def shared_out(sizes, weights, epochs=3):
    """Targets by source: share by weight, stop sources at ``epochs`` times their size, share the rest again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    stopped = {}
    while True:
        rest = sum(sizes.values()) - sum(stopped.values())
        active = [name for name in names if name not in stopped]
        share = {name: rest * weight[name] / sum(weight[n] for n in active) for name in active}
        above = {name: epochs * sizes[name] for name in active if share[name] > epochs * sizes[name]}
        if not above:
            return stopped | share
        stopped |= above


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 500, "c": 40, None: 7},
    {"a": 1, "b": 2, "c": 3, "d": 4, "e": 1000},
    {"a": 300, "b": 300, "c": 300},
    {"a": 5},
])
def test_mix_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table, (5.0, 2.0, 1.0), 3).collect()}
    assert found == pytest.approx(shared_out(sizes, (5, 2, 1)))


def test_near_duplicates_match_all_pairs(spark, odd, empty):
    words = LONG.split()[:300]
    near = [(100 + i, " ".join(words[:i] + ["changed"] + words[i:]), "a") for i in range(0, 60)]
    rows = ODD[:9] + near
    marks = {i: fingerprint(t or "", 3) for i, t, _ in rows}
    group = {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3) for i in marks}
    divided = near_duplicates(documents(spark, rows), shard_points=3)
    assert {r.doc_id: r.component_id for r in divided.collect()} == group
    found = near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.fingerprint & (2**64 - 1) for r in found} == marks
    assert near_duplicates(empty).count() == 0


def test_vantage_point_tree_connects_what_all_pairs_connect():
    import numpy as np

    rng = random.Random(2)
    seeds = [rng.getrandbits(64) for _ in range(300)]
    points = sorted({s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for s in seeds for _ in range(4)})

    def groups(pairs):
        root = list(range(len(points)))

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[find(a)] = find(b)
        return {frozenset(i for i in range(len(points)) if find(i) == r) for r in {find(i) for i in range(len(points))}}

    pairs = [(a, b) for a in range(len(points)) for b in range(a) if (points[a] ^ points[b]).bit_count() <= 3]
    assert groups(tree_links(np.array(points, np.uint64), 3)) == groups(pairs)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 199), (199, 200)]
    for links_per_task in (20, 500_000):
        found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), links_per_task).collect()}
        assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 199: 199, 200: 199}
    assert components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_lines_go_and_come_back(spark, odd, empty, workdir):
    shared = "  This line is shared by a good many documents of the corpus. "
    rows = [(i, f"{shared}\nown line {i}\n{shared.upper() if i % 2 else ''}", "a") for i in range(8)] + [(50 + i, t, s) for i, t, s in ODD[:9]]
    docs = documents(spark, rows)
    index = LineIndex(spark, workdir + "/lines", shards=4)
    index.insert(docs)
    kept = {r.doc_id: r for r in index.clean(docs).collect()}
    assert all(kept[i].kept_text == f"own line {i}" + "\n" * (not i % 2) for i in range(7))
    assert kept[7].kept_text == rows[7][1] and kept[7].n_dropped == 0  # the largest id keeps its lines
    assert all(kept[50 + i].kept_text == (t or "") for i, t, _ in ODD[:9])
    index.delete(docs.where("doc_id in (5, 6, 7)"))
    assert {r.doc_id: r.n_dropped for r in index.clean(docs.where("doc_id in (3, 4)")).collect()} == {3: 2, 4: 0}
    assert index.repeated().first().keeper == 4
    index.delete(docs.where("doc_id = 0"))
    assert index.repeated().count() == 0
    assert {r.n_dropped for r in index.clean(docs).collect()} == {0}
    index.insert(empty)
    assert index.clean(empty).count() == 0


def test_lines_stay_repeated_when_many_others_leave(spark, workdir):
    lines = ["\n".join(f"{name} number {i} of the lines that two documents share" for i in range(20_000)) for name in ("staying", "leaving")]
    docs = documents(spark, [(i, lines[i // 2], "a") for i in range(4)])
    index = LineIndex(spark, workdir + "/lines", min_docs=2, shards=16)
    index.insert(docs)
    index.delete(docs.where("doc_id >= 2"))
    assert {r.doc_id: r.n_dropped for r in index.clean(docs).collect()} == {0: 20_000, 1: 0, 2: 0, 3: 0}


def test_stopped_changes_of_lines_can_be_repeated(spark, workdir, monkeypatch):
    text = "This line is in every document of the index, so it goes.\n"
    docs = documents(spark, [(i, text + f"own {i}", "a") for i in range(6)])
    index = LineIndex(spark, workdir + "/lines", min_docs=2, shards=4)
    writes = 5

    def stopping_after(steps):
        done = []

        def write(df, path):
            if len(done) == steps:
                raise InterruptedError
            done.append(path)
            return materialise(df, path)

        return write

    def repeat_until_done(change, steps):
        for step in range(steps):
            monkeypatch.setattr("demandcast.llm.line_dedup.materialise", stopping_after(step))
            with pytest.raises(InterruptedError):
                change()
        monkeypatch.setattr("demandcast.llm.line_dedup.materialise", materialise)
        change()

    repeat_until_done(lambda: index.insert(docs.where("doc_id < 3")), writes)
    index.insert(docs.where("doc_id < 3"))  # nothing is counted twice
    repeat_until_done(lambda: index.insert(docs.where("doc_id >= 2")), writes)
    assert [(r.docs, r.keeper) for r in index.repeated().collect()] == [(6, 5)]
    repeat_until_done(lambda: index.delete(docs.where("doc_id in (0, 5)")), writes - 1)
    assert [(r.docs, r.keeper) for r in index.repeated().collect()] == [(4, 4)]
    index.delete(docs)
    assert index.repeated().count() == 0 and {r.n_dropped for r in index.clean(docs).collect()} == {0}


def test_lexicon_learns_from_few_toxic_documents(spark):
    # Made-up texts: 1 % are toxic; the invented word is in 40 % of these and in 0.5 % of the others.
    rows = [("grumblak river" if i < 8 else "river", 1.0, i % 4) for i in range(20)]
    rows += [("grumblak river" if i < 10 else "river", 0.0, i % 4) for i in range(1980)]
    lexicon = learned_lexicons(spark.createDataFrame(rows, "text string, label double, fold int"))[-1]
    assert "grumblak " in lexicon and "river " not in lexicon


def test_toxicity_on_held_out_documents(spark, odd, empty):
    # Made-up sentences; the toxic ones hold insults or invented words with a common beginning.
    rng = random.Random(3)
    plain = ["river", "stone", "quiet", "letter", "garden", "window", "you", "autumn", "paper", "music"]
    rows, labels = [], []
    for i in range(400):
        words, toxic = rng.choices(plain, k=rng.randint(20, 60)), i % 4 == 0
        if toxic:
            words[3::9] = ["idiot" if i % 8 else "grumbl" + rng.choice(["ak", "om", "ix"])] * len(words[3::9])
        rows.append((i, " ".join(words), "a"))
        labels.append((i, int(toxic)))
    docs = documents(spark, rows)
    model = fit_toxicity(docs, spark.createDataFrame(labels[:300] + [(None, 1), (5, None), (9999, 1)], "doc_id long, toxic int"), trees=3)
    scores = {r.doc_id: r.score for r in model.score(docs.where("doc_id >= 300")).collect()}
    assert sum((scores[i] >= 0.3) == bool(toxic) for i, toxic in labels[300:]) >= 97
    found = model.score(odd)
    assert found.columns == [*odd.columns, "score"] and all(0 <= r.score <= 1 for r in found.collect())
    unlabelled = fit_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in unlabelled.score(odd).collect()} == {0.0}


def test_features_of_a_long_text_take_linear_time(monkeypatch):
    words = ["you", "idiot", "river", "m0ron", "SHOUTED", "quiet,"]
    text = " ".join(random.Random(7).choices(words, k=20_000))
    whole = text_features(text, frozenset(["idiot "]))
    low = [w.lower() for w in re.findall("[a-zA-Z]+", text)]
    near = sum(w == "idiot" and "you" in low[max(0, i - 5) : i + 6] for i, w in enumerate(low))
    assert whole[FEATURES.index("insults_near_you")] == near
    monkeypatch.setattr("demandcast.llm.toxicity._PIECE", 1000)
    assert text_features(text, frozenset(["idiot "])) == whole
    started = time.monotonic()
    text_features("you idiot " * 400_000, frozenset())
    assert time.monotonic() - started < 30
