"""The manifest, the source audit and the personal data search against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodscope.llm import merkle, personal_data, source_divergence

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place long, tree string, level int, term string, key int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: repeated rows, a repeated id, nulls in every column, and an empty source beside a null one."""
    some = [(i, f"s{i % 4 if i % 3 else 0}", "en" if i % 5 else "de", i, f"Word{'abc'[i % 3]} the Ünï " * (i % 7) + f"\nend {i}") for i in range(60)]
    return [*some, some[3], (3, "s1", "en", 1, "again"), (None, "s1", None, None, None), (70, None, "en", 3, ""), (71, "", "en", 3, "the the"),
            (72, "alone", "fr", 9, "un texte"), (73, "s0", "en", 5, "the " * 20_000)]


@pytest.fixture(scope="module")
def docs(spark_session_for_hypothesis, rows):
    return spark_session_for_hypothesis.createDataFrame([(*r, 1, "x", 2, "y", 3) for r in rows], SCHEMA)


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(level: list[str], arity: int) -> list[list[str]]:
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + arity]) for i in range(0, len(levels[-1]), arity)])
    return levels


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_manifest_matches_trees_built_in_memory(docs, rows, arity):
    leaf = lambda r: _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append((r[0] is not None, r[0] or 0, leaf(r)))
    names = sorted(groups, key=lambda s: (s is not None, s or ""))
    subroots = {name: _tree([h for *_, h in sorted(groups[name])], arity)[-1][0] for name in names}
    root = _tree([subroots[name] for name in names], arity)[-1][0]
    changed = F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))
    seen = F.when(changed, merkle.row_digest(F.concat("text", F.lit("!")))).otherwise(merkle.row_digest())
    got = merkle.manifest(docs, merkle.row_digest(), seen, "source", "doc_id", arity).collect()
    assert sorted((r.leaf, r.subroot, r.root) for r in got) == sorted((leaf(r), subroots[r[1]], root) for r in rows)
    assert all((r.folded_root == root) == (r.doc_id is None or r.doc_id % 2 == 1) for r in got)


def test_manifest_of_few_rows(docs):
    sign = lambda df: merkle.manifest(df, merkle.row_digest(), merkle.row_digest(), "source", "doc_id").collect()
    assert sign(docs.where("false")) == []
    (one,) = sign(docs.where("doc_id = 72"))
    assert one.leaf == one.subroot == one.root == one.folded_root and one.path == []


def _audit(rows, least: int) -> list[tuple]:
    used, held, out = defaultdict(Counter), defaultdict(Counter), []
    for _, source, lang, _, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        used[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    price = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        shares = lambda c: [1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept]
        of = {source: shares(c) for (where, source), c in used.items() if where == lang}
        whole = shares(sum((used[lang, source] for source in of), Counter()))
        for source, mine in of.items():
            pairs = [(-sum(map(price, mine, of[other])), other) for other in of if other != source]
            terms = [(-price(p, q), t) for t, p, q in zip(kept, mine, whole) if used[lang, source][t] and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("least", [1, 10])
def test_source_distances_match_term_by_term_sums(docs, rows, least, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 16)
    got = source_divergence.divergence(docs, least).collect()
    assert sorted(map(tuple, got)) == _audit(rows, least)
    assert source_divergence.divergence(docs.where("false"), least).count() == 0


def test_wide_blocks_are_multiplied_in_stripes(docs, rows, monkeypatch):
    import pandas as pd

    block = pd.DataFrame([(s, t, n, 100 * n + 7) for s in "abcd" for t, n in enumerate(range(len(s) + ord(s) % 3, 40))]
                         + [(s, -1, 0, 7) for s in "abcde"], columns=["source", "term", "level", "share"]).assign(n_terms=40)
    whole = source_divergence.price_block(block)
    monkeypatch.setattr(source_divergence, "BLOCK_COLUMNS", 7)
    assert source_divergence.price_block(block).equals(whole) and len(whole) == 20


SHAPES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Invented addresses and numbers, some of them broken on purpose.
ODD_TEXTS = [
    None, "", "a@b.c_d@e.f.g..h@i", "x@y@z.w", "1.2.3.4.5.6.7.8.9", "001.2.3.4 256.1.1.1 0000.0.0.0 1.2.3.", "+1 (743) 555-3824+1 555 555 5555-",
    "4111 1111 1111 1111 4111-1111-1111-1111", "é4111111111111111é", "a" * 50_000 + "@b.c", "9" * 50_000, "1.2.3.4 " * 5_000, "+" + "1(" * 20_000,
    "a@b.c" + ".d" * 20_000, "😀 a@b.c 😀😀 10.0.0.1", "x..@a.b-.c .@a.b a@@b.c",
]


def _plain_spans(text: str) -> list[tuple]:
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda v: re.sub("[^0-9]", "", v)
    valid = {"email": lambda v: True, "ip": lambda v: all(int(p) <= 255 for p in v.split(".")),
             "card": lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v)), "phone": lambda v: 10 <= len(digits(v)) <= 15}
    return sorted((m.start(), kind, m.end()) for kind, shape in SHAPES.items() for m in re.finditer(shape, text or "") if valid[kind](m[0]))


def test_personal_data_of_known_shapes_matches_plain_patterns(spark):
    texts = [*enumerate(ODD_TEXTS), (6, ODD_TEXTS[6]), (None, "a@b.c without an id")]
    found = personal_data.find_personal_data(spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, kind int")).collect()
    got = sorted((r.doc_id or 0, sorted((f.start, f.kind, f.end) for f in r.findings if not f.kind.startswith("likely"))) for r in found)
    assert got == sorted((i or 0, _plain_spans(t)) for i, t in texts)
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_surroundings_reveal_identifiers_of_other_shapes(spark):
    # Invented numbers.
    rows = [(i, f"Some words. Please call me at +1 ({200 + i}) 555-{1000 + i} or later {w}") for i, w in enumerate("abcde")]
    rows += [(10, "now call me at (743) 555-3824 or later"), (11, "He paid 1234567 for it, and they call me maybe"),
             (12, "note: (743) 555-3824, customer 1234567"), (13, "you call me at 020 7946 0018, please")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    likely = {r.doc_id: [(f.kind, f.value) for f in r.findings] for r in found if r.doc_id >= 10}
    number = ("likely_phone", "(743) 555-3824")
    assert likely == {10: [number], 11: [], 12: [number], 13: [("likely_phone", "020 7946 0018")]}
