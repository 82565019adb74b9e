"""Finding secrets in source code, configuration and prose.

Two searches run over each whole text. Fixed patterns find ``password=...``
pairs, access key ids and long hex strings. An assignment-aware lexer then reads
``name = value`` in its usual spellings, follows names to the literals they were
given earlier (joined with ``+`` or named inside a string too), and scores each literal by
how sensitive the name is that receives it and by how much the literal looks like a real value.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.workers import import_path_for_workers
from moodscope.sources.tables import load_table

# In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "literal", "constant")

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
SHORTEST_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# name, an optional closing quote or bracket, an optional type, and an assignment sign
PAIR = re.compile(
    r"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*)["'\])]{0,2}[ \t]*"""
    r"""(?::[ \t]*[&*]?(?P<type>[A-Za-z_][\w.]*)(?:[ \t]*[|&][ \t]*[A-Za-z_][\w.]*|\[[^\]=\n"']*\]+|<[^=\n"']*>|\?)*+[ \t]*=(?![=>])|(?P<more>\+=)|[:?]=|=>|=(?!=)|:(?!:))[ \t]*"""
)
# What may stand before a value: the lookup whose default it is, an opening bracket, or the sign of a YAML block.
LOOKUP = re.compile(r"""[\w.]*(?i:env|environ|get)\w*\([ \t]*(?:"[^"\n]*"|'[^'\n]*')[ \t]*,[ \t]*""")
BRACKET = re.compile(r"[(\[]\s*(?=[A-Za-z]{0,2}[\"'])")
BLOCK = re.compile(r"[|>][+-]?[ \t]*\r?\n[ \t]+")
# A literal may have a prefix (b"...") and escapes; its value is taken as written.
PART = re.compile(
    r"""(?:[A-Za-z@$]{1,2}8?(?=["']))?(?:"{3}(?P<doubles>(?:[^"\\]++|\\.|"(?!""))*+)"{3}|'{3}(?P<singles>(?:[^'\\]++|\\.|'(?!''))*+)'{3}"""
    r"""|"(?P<double>(?:[^"\n\\]|\\.)*)"|'(?P<single>(?:[^'\n\\]|\\.)*)')"""
    r"""|`(?P<back>[^`\n]*)`|(?P<bare>(?:[^\s,;"'`(){}\[\]$]++|\$\{\w+\}|\$)++)""", re.S
)
PLUS = re.compile(r"[ \t]*\+[ \t]*")
IN_BRACKETS = re.compile(r"\s*\+\s*|\s*(?=[A-Za-z]{0,2}[\"'])")  # strings side by side are joined
REFERENCE = re.compile(r"\$?\{(?P<braced>[A-Za-z_]\w*)\}|\$(?P<plain>[A-Za-z_]\w*)")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# How sensitive a target is, by the last word or two of its name.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 1.0, "credential": 1.0,
    "credentials": 1.0, "apikey": 1.0, "api key": 1.0, "access key": 1.0, "private key": 1.0, "secret key": 1.0,
    "signing key": 1.0, "encryption key": 1.0, "pwd": 0.8, "auth": 0.7,
}
SENSITIVE_STEMS = (b"pass", b"pwd", b"secret", b"token", b"credential", b"key", b"auth")
PLACEHOLDER = re.compile(r"(?i)(.)\1*|.*(example|change_?me|placeholder|your[_-]|xxx|todo|redacted|dummy).*|none|null|true|false|[<$%{].*")
LEAST_SCORE = 0.5


class Span(NamedTuple):
    """A finding: its kind, code-point range, the name it belongs to, and its score."""

    kind: str
    start: int
    end: int
    name: str | None
    score: float


class Literal(NamedTuple):
    """A value and where in the text its parts were written.

    ``value`` has each part once, ``size`` counts repeated ones too.
    """

    value: str
    size: int
    places: tuple[tuple[int, int], ...]
    quoted: bool


def name_weight(name: str) -> float:
    """Sensitivity of an assignment's target (0 for an ordinary name)."""
    words = [w.lower() for w in NAME_PART.findall(name)]
    return max((SENSITIVE.get(" ".join(words[-n:]), 0.0) for n in (1, 2) if len(words) >= n), default=0.0)


def value_weight(literal: Literal) -> float:
    """How much a literal looks like a secret: 0 for short texts, placeholders and plain words."""
    value = literal.value
    if literal.size < SHORTEST_VALUE or " " in value.strip() or PLACEHOLDER.fullmatch(value):
        return 0.0
    classes = sum(bool(re.search(c, value)) for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    if classes >= 2 and re.search("[0-9]", value):
        return 1.0
    return 0.6 if literal.quoted else 0.0


def read_value(text: str, at: int, known: dict[str, list[Literal]]) -> Literal | None:
    """The literal written at ``at``, with known names replaced and its parts joined.

    A bare word stands for a quoted literal only, but ``$NAME`` and ``{NAME}`` for any.
    """
    places: dict[tuple[int, int], None] = {}  # in order, each once: names that are joined to themselves double at every step
    size, quoted, joint = 0, False, PLUS
    if lookup := LOOKUP.match(text, at):
        at = lookup.end()
    elif bracket := BRACKET.match(text, at):
        at, joint = bracket.end(), IN_BRACKETS
    elif block := BLOCK.match(text, at):
        at = block.end()
    while part := PART.match(text, at):
        kind = part.lastgroup
        start, end = part.span(kind)
        if kind == "bare" and any(l.quoted for l in known.get(part["bare"], ())):
            named, start = [(start, end, known[part["bare"]])], end
        else:
            named = [(*r.span(), known[r[r.lastgroup]]) for r in REFERENCE.finditer(text, start, end) if r[r.lastgroup] in known]
            quoted = quoted or kind != "bare"
            if kind == "bare":
                end = start + len(part["bare"].rstrip("."))
        for name_start, name_end, found in named:
            if name_start > start:
                places[start, name_start] = None
                size += name_start - start
            for literal in found:
                places |= dict.fromkeys(literal.places)
                size, quoted = size + literal.size, quoted or literal.quoted
            start = name_end
        if end > start or not named:
            places[start, end] = None
            size += end - start
        join = joint.match(text, part.end())
        if not join:
            break
        at = join.end()
    return Literal("".join(text[start:end] for start, end in places), size, tuple(places), quoted) if places else None


def assigned_secrets(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through constants."""
    known: dict[str, list[Literal]] = {}  # all that was assigned and appended to a name, in order
    found = []
    for pair in PAIR.finditer(text):
        literal = read_value(text, pair.end(), known)
        if literal is None:
            continue
        # In "settings: password = ..." the second word is a name, not a type.
        names = [name for name in pair.group("name", "type") if name]
        for name in names:
            known[name] = known.get(name, []) if pair["more"] else []
            known[name].append(literal)
        name = max(names, key=name_weight)
        weight = name_weight(name)
        score = weight and weight * value_weight(literal)
        if score >= LEAST_SCORE:
            for start, end in literal.places:
                found.append(Span("literal" if start >= pair.end() else "constant", start, end, name, score))
    return found


def find_secrets(text: str | None) -> list[Span]:
    """All findings in a text, ordered by start, then kind; a null text has none."""
    if not text:
        return []
    lowered = text.encode("utf-8", "surrogatepass").lower()
    found = [Span("hex", *m.span(), None, 1.0) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [Span("access", *m.span(), None, 1.0) for m in ACCESS.finditer(text)]
    if any(w in lowered for w in ASSIGN_WORDS):
        found += [Span("assign", *m.span(), m[1], 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    if any(w in lowered for w in SENSITIVE_STEMS):
        found += set(assigned_secrets(text))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end, s.name or ""))


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, findings`` of every row; ``findings`` lists kind, start, end, name and score.

    Positions are code points, ends exclusive. Null and empty texts have an
    empty list. Repeated rows and null ids stay.
    """
    import_path_for_workers(documents.sparkSession)

    @F.pandas_udf("array<struct<kind:string,start:long,end:long,name:string,score:double>>")
    def findings(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [s._asdict() for s in find_secrets(t)])

    return documents.select("doc_id", findings(F.coalesce("text", F.lit(""))).alias("findings"))


def _listed(findings: Column) -> Column:
    written = F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.concat_ws(",", F.array_distinct(written))  # a constant may reach several names


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document: counts per pattern, a digest of them, and all spans."""
    found = scan_secrets(load_table(spark, root, "documents"))
    of = lambda *kinds: F.filter("findings", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_listed(of(*KINDS[:3])), 256).alias("base_sha256"),
        _listed(F.col("findings")).alias("spans"),
    )
