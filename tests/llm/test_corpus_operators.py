"""Each corpus operator against a brute-force version, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import pytest

import corpus_pipeline
from moodscope.llm import (
    decontamination, language_id, line_dedup, order_minhash, secret_scan, sharding, simhash_dedup, source_mixing,
    token_counts, toxicity,
)

SCHEMA = "doc_id long, text string, source string, lang string, size int, link string"
WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty knoll larch maple north ocean pearl".split()


def prose(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3)) % len(WORDS)] + str((seed * i) % 5) for i in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, repeated rows, copies, a null id, and a very long text."""
    plain = [(i, prose(i, 40 + i)) for i in range(20)]
    return [*plain, (20, None), (21, ""), (22, plain[3][1]), (22, plain[3][1]), (None, "a text without an id"),
            (23, plain[4][1] + " more"), (24, prose(5, 30_000)), (25, "Ünïcode 😀\n\n  spaces ▁ </s>")]


@pytest.fixture(scope="module")
def docs(spark_session_for_hypothesis, texts):
    rows = [(i, t, None if i == 2 else f"s{(i or 0) % 3}", "en", 7, "x") for i, t in texts]
    return spark_session_for_hypothesis.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_token_counts_match_the_library(docs, empty, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    got = sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect())
    assert got == sorted((i or -1, len((t or "").encode()), len(library.encode(t or ""))) for i, t in texts)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_simhash_groups_match_all_pairs(docs, empty):
    got = simhash_dedup.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    group = {r.doc_id: r.component_id for r in got}
    for a, b in combinations([r for r in got if r.doc_id is not None], 2):
        if bin((a.fp ^ b.fp) & (2**64 - 1)).count("1") <= 4:
            assert group[a.doc_id] == group[b.doc_id] <= min(a.doc_id, b.doc_id)
    assert group[22] == 3 and group[21] == 20
    assert simhash_dedup.near_duplicates(empty).count() == 0


def test_vantage_tree_links_what_close_pairs_link():
    import numpy as np

    rng = np.random.default_rng(3)
    fps = rng.integers(0, 2**64, 5000, np.uint64)
    fps[1::2] = fps[::2] ^ np.uint64(0b1011)
    links = simhash_dedup.spanning_links(fps, 4)
    assert {tuple(sorted(link)) for link in links} == {(i, i + 1) for i in range(0, 5000, 2)}


def test_contamination_matches_brute_force(spark, docs, empty, texts):
    items = spark.createDataFrame(
        [(1, " ".join(prose(6, 30).upper().split()[5:18])), (2, "a text, without an ID!"), (3, None), (4, "..."), (5, prose(99, 12))],
        "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {tuple(w[s:s + 10]) for r in items.collect() if (w := split(r.text)) for s in range(max(1, len(w) - 9))}
    want = []
    for i, t in texts:
        words, hit = split(t), set()
        for window in windows:
            for s in range(len(words) - len(window) + 1):
                if tuple(words[s:s + len(window)]) == window:
                    hit |= set(range(s, s + len(window)))
        want.append((i or -1, len(words), len(hit)))
    got = decontamination.contamination(docs, items)
    assert sorted((r.doc_id or -1, r.n_words, r.n_hit) for r in got.collect()) == sorted(want)
    assert any(n for *_, n in want)
    assert decontamination.contamination(empty, items).count() == 0


def test_changed_benchmark_passages_are_near(spark):
    words = "one two three four five six seven eight nine ten".split()
    texts = [words, [*words[:5], "extra", *words[5:]], [*words[:4], *words[5:]], [*words[:9], "other"], ["one", "other", "text"]]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:6], "unseen", *words[7:]]))], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(rows, items).collect()}
    assert [got[i].n_hit for i in range(5)] == [10, 0, 0, 0, 0] and got[0]["items"] == ["1"]
    assert got[0].near_items == ["2"] and got[0].near_share == 0.9
    assert got[1].near_items == ["1", "2"] and got[1].near_share == 1.0
    assert got[2].near_items == got[3].near_items == ["1", "2"] and got[2].near_share == got[3].near_share == 0.9
    assert got[4].n_near == 0 and got[4].near_share == 0.0


def test_one_changed_word_never_hides_a_passage(spark):
    """Every word of a ten-word item replaced, removed or preceded by another one in turn, among texts that use the words too."""
    words = "amber birch cedar delta ember fjord grove heron inlet jetty".split()
    changed = [[*words[:i], *new, *words[i + cut:]] for i in range(10) for new, cut in ((["knoll"], 1), ([], 1), (["knoll"], 0))]
    noise = [[w, "maple"] * (i + 1) for i, w in enumerate(words)] + [words[::-1]]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(changed + noise)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    near = {r.doc_id for r in decontamination.contamination(rows, items).where("n_hit > 0 OR near_share >= 0.9").collect()}
    assert near == set(range(len(changed)))


def test_order_minhash_sees_order(spark, docs, empty):
    half = [f"word{i}" for i in range(400)]
    pair = spark.createDataFrame([(" ".join(half), " ".join(half[200:] + half[:200]))], "a string, b string")
    prints = order_minhash.with_fingerprint(order_minhash.with_fingerprint(pair, "a", "fa"), "b", "fb")
    assert 0.1 < prints.select(order_minhash.likeness("fa", "fb")).first()[0] < 0.9
    got = order_minhash.fingerprint_edits(docs).collect()
    assert len(got) == docs.count() and {len(r.fingerprint) for r in got} == {256}
    assert order_minhash.fingerprint_edits(empty).count() == 0


def test_secrets_follow_constants():
    # Invented credentials.
    text = 'base = "a8f3k2Q"\ndb_password = base + "Zz91"\ntoken_count = 5555555\nPASSWORD: required soon'
    found = secret_scan.find_secrets(text)
    assert [(s.kind, text[s.start:s.end]) for s in found] == [
        ("constant", "a8f3k2Q"), ("literal", "Zz91"), ("assign", "PASSWORD: required")]
    assert secret_scan.find_secrets(None) == secret_scan.find_secrets("") == []


@pytest.mark.parametrize("text, secret", [  # Invented credentials.
    (r'password = "ab\"c1234567"', r'ab\"c1234567'), ('token = b"abcdef123456"', "abcdef123456"), ("secret = rb'abcdef123456'", "abcdef123456"),
    ('password: str = "hunter2x9"', "hunter2x9"), ('password: Optional[str] = "hunter2x9"', "hunter2x9"),
    ('let token: &str = "hunter2x9"', "hunter2x9"), ('password: str | None = "hunter2x9"', "hunter2x9"),
    ('password = """hunter2x9abc"""', "hunter2x9abc"), ("password = '''hunter2\nx9abc'''", "hunter2\nx9abc"),
    ('password = ("hunter2x9")', "hunter2x9"), ('password = (\n    "hunter2"\n    "x9abc"\n)', "x9abc"),
    ('password += "abc12345"', "abc12345"), ("password ?= abc12345", "abc12345"),
    ('password = os.getenv("P", "hunter2x9")', "hunter2x9"), ("db:\n  password: |\n    hunter2x9\n  port: 1", "hunter2x9")])
def test_secrets_in_other_spellings(text, secret):
    assert secret in [text[s.start:s.end] for s in secret_scan.find_secrets(text) if s.kind == "literal"]


@pytest.mark.parametrize("text", [  # Invented credentials.
    "BASE=a8f3k2Q9\nDB_PASSWORD=$BASE", 'BASE=a8f3k2Q9\nDB_PASSWORD="${BASE}"', 'base = "a8f3k2Q9"\npassword = f"{base}"',
    'base = "a8f3k2Q9"\npassword = f"x-{base}-y"', "BASE=a8f3k2Q9\nDB_PASSWORD=${BASE}", 'password = "a8f3k2Q9"\npassword += "z"', 'base = "a8f3"\nbase += "a8f3k2Q9"\npassword = base'])
def test_secrets_reach_names_through_references(text):
    assert "a8f3k2Q9" in [text[s.start:s.end] for s in secret_scan.find_secrets(text) if s.kind in ("constant", "literal")]


def test_ordinary_assignments_hold_no_secrets():
    text = 'count = total12345\nsecret_count = count\npassword = os.getenv("P1234567")\ntoken = next_token()\npassword: "${UNKNOWN}"\n'
    assert [s for s in secret_scan.find_secrets(text) if s.kind in ("constant", "literal")] == []


def test_secrets_of_a_table_match_plain_patterns(spark, tmp_path, empty):
    """Digest and counts against the three patterns applied one by one; made-up credentials in odd rows."""
    texts = [None, "", "é password: hunter2x9, token=abc AKIA" + "A1" * 8, 'key = "k3y-value9"\npassword = key\ntoken = key', "0a" * 40]
    rows = spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    patterns = {"assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
                "access": ("(AKIA[A-Z0-9]+)", 20), "hex": ("([0-9a-f]+)", 24)}
    for r in secret_scan.document_secrets(spark, str(tmp_path)).collect():
        found = {k: [m.span() for m in re.finditer(p, texts[r.doc_id] or "") if len(m[1]) >= n] for k, (p, n) in patterns.items()}
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(len, found.values()))
        listed = sorted((start, list(found).index(k), f"{k}:{start}:{end}") for k, spans in found.items() for start, end in spans)
        assert r.base_sha256 == hashlib.sha256(",".join(t for *_, t in listed).encode()).hexdigest()
        spans = r.spans.split(",")
        assert len(spans) == len(set(spans)) and {t for *_, t in listed} <= {*spans}
    assert secret_scan.scan_secrets(empty).count() == 0


def test_names_joined_to_themselves_stay_small():
    text = 'key = "a1"\n' + "key = key + key\n" * 200 + 'settings: password = key'  # Invented credential.
    assert ("constant", 7, 9, "password") in [s[:4] for s in secret_scan.find_secrets(text)]


def test_secrets_of_many_parts():
    text = "password = " + " + ".join(f'"a{i}"' for i in range(20))  # Invented credential.
    assert sum(s.kind == "literal" for s in secret_scan.find_secrets(text)) == 20


def test_shards_are_even_and_keep_copies_together(spark, empty):
    rows = spark.range(1000).selectExpr("id AS doc_id", "concat('t', IF(id < 300, -1, id div 2)) AS text")
    got = sharding.balanced_shards(rows, 8, rounds=10).join(rows, "doc_id").toPandas()
    sizes = got.groupby("shard").slot.agg(["count", "min", "max"])
    assert len(sizes) == 8 and (sizes["count"] == 125).all() and (sizes["max"] == 124).all()
    assert (got[got.doc_id >= 300].groupby("text").shard.nunique() == 1).mean() > 0.95
    assert sharding.balanced_shards(empty).count() == 0


def test_large_groups_that_fit_a_shard_stay_whole(spark):
    rows = spark.range(2000).selectExpr("id AS doc_id", "concat('t', CASE WHEN id < 300 THEN id div 100 WHEN id < 500 THEN 9 ELSE id END) AS text")
    got = sharding.balanced_shards(rows, 16).join(rows, "doc_id").toPandas()
    assert (got.groupby("shard").slot.agg(lambda s: sorted(s) == list(range(125)))).all()
    assert got[got.doc_id < 500].groupby("text").shard.nunique().to_dict() == {"t0": 1, "t1": 1, "t2": 1, "t9": 2}


def test_copies_gather_in_one_shard_round_by_round(spark):
    rows = spark.range(2000).selectExpr("id AS doc_id", "concat('t', id div 4) AS text")
    together = [
        (sharding.balanced_shards(rows, 8, rounds=rounds).join(rows, "doc_id").toPandas().groupby("text").shard.nunique() == 1).mean()
        for rounds in (0, sharding.ROUNDS)]
    assert together[0] < 0.1 and together[1] > 0.95


def test_filtering_stages_keep_clean_documents_whole(spark, docs, empty, texts, tmp_path):
    items = spark.createDataFrame([(1, " ".join(prose(6, 30).split()[5:18]))], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text or "") for r in clean.collect()) == sorted((i or -1, t or "") for i, t in texts if i != 6)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and 3 in ids and 22 not in ids
    for stage in (corpus_pipeline.drop_benchmark_leaks, corpus_pipeline.keep_one_of_near_duplicates):
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_changed_benchmark_passages_are_dropped_and_short_phrases_kept(spark, tmp_path):
    words = "amber birch cedar delta ember fjord grove heron inlet jetty".split()
    items = spark.createDataFrame([(1, " ".join(words)), (2, "maple north ocean pearl")], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [" ".join(words), " ".join([*words[:4], "knoll", *words[5:]]), " ".join([*words[:4], *words[5:]]), " ".join(words[:6]),
             "maple north then ocean pearl", "the maple north ocean pearl", None]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()} == {3, 4, 6}


def test_language_stage_keeps_every_text_in_a_language(spark):
    """Odd rows among plain ones: null, empty, letterless, repeated, without a declared language or an id."""
    said = {"en": "the house and the garden are there with them", "de": "das haus und der garten sind dort mit ihnen"}
    rows = [(i, f"{said[lang]} {i}", lang, "s", "x") for i, lang in enumerate(["en", "de"] * 20)]
    kept = [*rows, rows[3], (50, said["de"], None, None, None), (None, said["en"], "en", "s", None)]
    gone = [(60, None, "en", "s", None), (61, "", "en", "s", None), (62, "123 456 !?", "en", None, "x")]
    docs = spark.createDataFrame(kept + gone, "doc_id long, text string, lang string, source string, host string")
    got = corpus_pipeline.keep_known_languages(spark, docs, "")
    order = lambda found: sorted(map(tuple, found), key=repr)
    assert got.columns == docs.columns and order(got.collect()) == order(kept)
    assert corpus_pipeline.keep_known_languages(spark, docs.where("false"), "").count() == 0


def test_joined_tables_are_broadcast_only_if_short(spark, monkeypatch, capsys):
    from moodscope.llm import lookups

    rows = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    for limit, hinted in ((lookups.BROADCAST_BYTES, True), (50_000, False)):
        monkeypatch.setattr(lookups, "BROADCAST_BYTES", limit)
        spark.range(5).join(lookups.small_or_shuffled(rows), "id").explain("extended")
        assert ("strategy=broadcast" in capsys.readouterr().out) == hinted


def test_slots_follow_the_written_order(spark, tmp_path):
    rows = spark.range(600).selectExpr("id AS doc_id", "concat('text ', id) AS text", "'s' AS source", "hash(id) AS rank")
    rows.repartitionByRange(7, "rank").sortWithinPartitions("rank").write.parquet(f"{tmp_path}/mixed")
    got = corpus_pipeline.deal_into_shards(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").toPandas()
    assert len(got) == 600 and got.shard.nunique() == 16
    for _, shard in got.sort_values("slot").groupby("shard"):
        assert shard["slot"].tolist() == list(range(len(shard))) and shard["rank"].is_monotonic_increasing


def test_reworked_texts_share_a_shard(spark, tmp_path):
    """Made-up texts in pairs: the second has other words in its last tenth."""
    words = lambda seed, n: " ".join(f"w{(seed * 7919 + i * 104729) % 99991}" for i in range(n))
    texts = [" ".join([words(pair, 180), words(1000 + 2 * pair + half, 20)]) for pair in range(256) for half in (0, 1)]
    spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/mixed")
    got = corpus_pipeline.deal_into_shards(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").toPandas()
    assert got.groupby("shard").size().tolist() == [32] * 16
    assert (got.groupby(got.doc_id // 2).shard.nunique() == 1).mean() > 0.8


def _slots(spark, weights: list[float], blocks: list[int]) -> list:
    rows = [(f"s{i:04}", w / sum(weights), n) for i, (w, n) in enumerate(zip(weights, blocks))]
    return source_mixing.block_slots(spark.createDataFrame(rows, "source string, weight double, blocks long")).orderBy("slot").collect()


def _furthest_off(slots: list, weights: list[float]) -> float:
    import numpy as np

    at = np.array([int(r.source[1:]) for r in slots if r.on_target])
    after = np.arange(1, len(at) + 1)
    return max(abs(np.cumsum(at == i) - after * w / sum(weights)).max() for i, w in enumerate(weights))


def test_mix_stays_within_a_block_of_its_weights_over_a_long_run(spark):
    slots = _slots(spark, [0.9, 0.1], [90_000, 10_000])
    assert [r.slot for r in slots] == list(range(100_000)) and all(r.on_target for r in slots)
    assert _furthest_off(slots, [0.9, 0.1]) < 1


def test_mix_of_many_uneven_sources(spark):
    weights = [1 / (i + 1) ** 1.5 for i in range(150)]
    blocks = [int(12_000 * w / sum(weights)) + 1 + i % 3 for i, w in enumerate(weights)]
    slots = _slots(spark, weights, blocks)
    assert _furthest_off(slots, weights) < 1 and sum(r.on_target for r in slots) > 5_000
    assert [r.slot for r in slots] == list(range(sum(blocks)))
    assert sorted((r.source, r.block) for r in slots) == [(f"s{i:04}", j) for i, n in enumerate(blocks) for j in range(n)]


def test_mix_of_more_than_a_thousand_sources(spark):
    slots = _slots(spark, [1.0 + i % 7 for i in range(1500)], [1 + i % 7 for i in range(1500)])
    assert len({r.source for r in slots}) == 1500 and _furthest_off(slots, [1.0 + i % 7 for i in range(1500)]) < 1


def test_mixed_order_has_every_document_once(docs, empty):
    got = sorted(source_mixing.mix_sources(docs, {"s0": 3.0}, block_bytes=100).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(docs.count()))
    first = [r.source for r in got if r.on_target]
    assert first and set(first) == {"s0"} and got[-1].source != "s0"  # sources without a weight come last
    assert source_mixing.mix_sources(docs, {}).count() == docs.count()
    assert source_mixing.mix_sources(empty).count() == 0


def test_repeated_passages_go_from_the_later_document(spark, docs, empty):
    shared = "this shared passage has more than eight words in it"
    rows = spark.createDataFrame([(1, f"one\n{shared}\nshort"), (2, f"two\n{shared}\nshort\nown"), (3, "short\nown"), (4, None)],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(rows).collect()}
    assert got == {1: f"one\n{shared}\nshort", 2: "two\nown", 3: "short\nown", 4: None}
    assert line_dedup.drop_repeated_lines(docs).count() == docs.count()
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_repeated_and_moved_lines_go_too():
    long = [8] * 9
    assert line_dedup.repeated_lines([1, 2, 3], [7, 2, 8, 2, 9], long[:5]) == [1, 3]
    assert line_dedup.repeated_lines([7, 2, 8, 2, 9], [1, 2, 3], long[:3]) == [1]
    assert line_dedup.repeated_lines([1, 2, 3, 4, 5, 6], [4, 5, 6, 0, 1, 2, 3], long[:7]) == [0, 1, 2, 4, 5, 6]
    assert line_dedup.repeated_lines([1, 2, 0, 1, 3], [8, 1, 3, 9, 3], [1, 8, 1, 1, 1]) == [1, 2]


def test_passages_of_short_lines_and_without_spaces_go(spark):
    code = "\n".join(f"call_{i}(x);" for i in range(10))
    chinese = "这个段落没有空格但是它很长所以可以识别"  # a long line without spaces
    rows = spark.createDataFrame([(1, f"{code}\none"), (2, f"two\n{code}"), (3, f"three\n{chinese}"), (4, f"{chinese}\nfour\ncall_1(x);\ncall_2(x);")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(rows).collect()}
    assert got == {1: f"{code}\none", 2: "two", 3: f"three\n{chinese}", 4: "four\ncall_1(x);\ncall_2(x);"}


def test_no_shared_run_of_lines_is_left_and_nothing_else_goes(spark):
    """Against all pairs of documents, made of few different lines of one to nine words, some of them empty."""
    rng = random.Random(5)
    lines = ["", *(" ".join([f"w{i}"] * (1 + i % 9)) for i in range(60))]
    docs = [[rng.choice(lines) for _ in range(rng.randrange(1, 14))] for _ in range(60)]
    size = lambda part: sum(len(line.split()) for line in part)
    shared = lambda part, earlier: any(part == doc[i:i + len(part)] for doc in earlier for i in range(len(doc)))
    rows = spark.createDataFrame([(i, "\n".join(doc)) for i, doc in enumerate(docs)], "doc_id long, text string")
    for r in line_dedup.drop_repeated_lines(rows).collect():
        doc, removed = docs[r.doc_id], set(r.removed)
        blocks = [range(i, j) for i in range(len(doc)) for j in range(i + 1, len(doc) + 1)
                  if size(doc[i:j]) >= 8 and shared(doc[i:j], docs[:r.doc_id])]
        shortest = [b for b in blocks if doc[b[0]] and size(doc[b[0]:b[-1]]) < 8]
        assert {at for b in shortest for at in b} <= removed <= {at for b in blocks for at in b}


def test_languages_use_all_evidence(spark, docs, empty):
    said = {"en": "the house and the garden are there with them", "de": "das haus und der garten sind dort mit ihnen"}
    model = language_id.TrigramModel(list(said.items()) * 5)
    rows = spark.createDataFrame([(1, said["en"], None, None, "h"), (2, said["de"], "de", "de", "h"), (3, None, "de", None, None)],
                                 "id long, text string, declared string, suffix string, host string")
    got = {r.id: (r.lang, r.identified) for r in language_id.identify_languages(rows, model).collect()}
    assert got == {1: ("en", True), 2: ("de", True), 3: ("de", False)}
    assert language_id.identify_languages(rows.where("false"), model).count() == 0


def test_declarations_and_suffixes_mean_what_they_say(spark):
    """Short texts that fit two languages equally; a code for a third language, and a suffix whose letters mislead."""
    model = language_id.TrigramModel([("fi", "talo ja puutarha ovat siellä"), ("ca", "la casa i el jardí hi són"), ("en", "the house and the garden are there")] * 5)
    pages = [(i, f"https://h{i}.example.ca/x", "<html><p>the house and the garden are there</p></html>") for i in range(12)]
    pages += [(100, "https://a.example.ca/", "<html><p>77 x</p></html>"), (101, "https://b.example.org/", '<html lang="fil"><p>77 x</p></html>'),
              (102, "https://b.example.org/", '<html lang="FI-fi"><p>77 x</p></html>')]
    evidence = language_id.page_evidence(spark.createDataFrame(pages, "id long, url string, html string"))
    assert {r.id: (r.declared, r.suffix) for r in evidence.where("id > 99").collect()} == {100: ("", ".ca"), 101: ("fil", ".org"), 102: ("FI-fi", ".org")}
    got = {r.id: r.lang for r in language_id.identify_languages(evidence, model).collect()}
    assert got[100] == "en" and got[101] != "fi" and got[102] == "fi"


def test_held_out_documents_are_identified(spark):
    """The declared language of the documents stays hidden; the model learns from other documents."""
    from conftest import data_root

    documents = spark.read.parquet(f"{data_root('sf0.01')}/documents.parquet").where("length(text) > 200")
    model = language_id.train_trigrams(documents.where("doc_id % 2 = 0"))
    hidden = documents.where("doc_id % 2 = 1").selectExpr("doc_id AS id", "text", "lang AS true_lang", "string(null) AS lang", "string(null) AS source")
    found = language_id.identify_languages(language_id.document_evidence(hidden), model).join(hidden.select("id", "true_lang"), "id")
    assert found.where("lang = true_lang").count() >= 0.95 * found.count() > 0


def test_rare_languages_are_known(spark):
    rows = spark.range(20_000).selectExpr("IF(id < 8, concat('x', id), 'en') AS lang", "concat('text ', id) AS text")
    assert language_id.train_trigrams(rows).languages == ["en", *(f"x{i}" for i in range(8)), "und"]


def test_toxicity_without_labels_and_held_out_accuracy(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(docs, none).collect()} == {0.0}
    rows = spark.range(900).selectExpr("id AS doc_id", "concat('a calm text number ', id, IF(id % 5 = 0, ' you vile fool', ' goodbye')) AS text")
    labels = rows.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    scored = toxicity.score_toxicity(rows, labels, labels.doc_id % 3 > 0).join(labels, "doc_id").where("doc_id % 3 = 0")
    assert scored.where("(score >= 0.3) = (toxic = 1)").count() >= 0.98 * scored.count()
