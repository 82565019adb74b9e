"""Language identification that weighs text, markup, address and host together.

Each kind of evidence gives a likelihood for every language, and Bayes' rule
multiplies them. The text's comes from a naive Bayes model over byte trigrams, a
declared markup language's from how often sources declare it rightly, and those of an address
suffix and a host from the other pages that share them. A host with
few pages leans on its domain, a domain on the whole table. Besides the known
languages there is ``und`` for text that looks like none of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.workers import import_path_for_workers
from moodscope.sources.tables import load_table, shared_dir, table_path

UNDETERMINED = "und"
TRAINING_ROWS = 2_000  # labelled texts the trigram model is fitted on, shared evenly by the languages
LEAST_ROWS = 50  # of each language, if it has so many
TABLE_BITS = 16  # trigrams share 2**16 counters
EVIDENCE_TRIGRAMS = 40  # neighbouring trigrams repeat each other, so a text counts as at most this many
DECLARED_RIGHT = 0.9  # share of declarations taken to be right
UNDETERMINED_PRIOR = 1e-8  # most text is in some language
PRIOR_PAGES = 10.0  # weight of the wider level in a host's or domain's prior


def trigram_slots(text: str) -> np.ndarray:
    """Counter of each byte trigram of the lower-cased text, padded with spaces."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    mixed = (codes[:-2] * 0x9E3779B1) ^ (codes[1:-1] * 0x85EBCA6B) ^ (codes[2:] * 0xC2B2AE35)
    return (mixed ^ (mixed >> 15)) & ((1 << TABLE_BITS) - 1)


class TrigramModel:
    """Log-likelihood per trigram of each language; the last one is ``und``."""

    def __init__(self, texts: list[tuple[str, str]]):
        self.languages = sorted({lang for lang, _ in texts})
        counts = np.full((len(self.languages) + 1, 1 << TABLE_BITS), 0.1)
        for lang, text in texts:
            counts[self.languages.index(lang)] += np.bincount(trigram_slots(text), minlength=1 << TABLE_BITS)
        shares = counts / counts.sum(axis=1, keepdims=True)
        if self.languages:  # undetermined text has the languages' trigrams, but evenly spread
            spread = np.sqrt(shares[:-1].mean(axis=0))
            shares[-1] = 0.5 / (1 << TABLE_BITS) + 0.5 * spread / spread.sum()
        self.table = np.log(shares).T.astype(np.float32)
        self.languages.append(UNDETERMINED)

    def evidence(self, text: str | None) -> np.ndarray:
        """Log-likelihoods of a whole text; all equal for a text without letters."""
        if not text or not any(map(str.isalpha, text)):
            return np.zeros(len(self.languages))
        slots, total = trigram_slots(text), np.zeros(len(self.languages))
        for at in range(0, len(slots), 1 << 16):
            total += self.table[slots[at:at + (1 << 16)]].sum(axis=0, dtype=np.float64)
        return total / len(slots) * min(len(slots), EVIDENCE_TRIGRAMS)


def train_trigrams(labelled: DataFrame, rows: int = TRAINING_ROWS) -> TrigramModel:
    """Fit on about ``rows`` rows of ``labelled(lang, text)`` that have both, with every language among them."""
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    each = max(LEAST_ROWS, rows / max(1, len(counts)))
    drawn = usable.sampleBy("lang", {lang: min(1.0, each / n) for lang, n in counts.items()}, seed=5) if counts else usable
    return TrigramModel([(r["lang"], r["text"]) for r in drawn.toLocalIterator()])


def _total(values: str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _with_probabilities(rows: DataFrame, logs: str, name: str) -> DataFrame:
    """Add ``name``: column ``logs`` as probabilities. Each step is a column, so that it is computed once."""
    return rows.withColumn("_peak", F.array_max(logs)).withColumn(
        "_powers", F.transform(logs, lambda x: F.exp(x - F.col("_peak")))).withColumn("_sum", _total("_powers")).withColumn(
        name, F.transform("_powers", lambda p: p / F.col("_sum"))).drop("_peak", "_powers", "_sum")


def identify_languages(rows: DataFrame, model: TrigramModel) -> DataFrame:
    """``id, lang, probability, identified`` of every row of ``rows``.

    ``rows`` has ``id`` (any type), ``text``, ``declared`` (markup language),
    ``suffix`` (last part of the address's domain, or a language folder) and ``host``; all but ``id`` may be
    null, which means no such evidence. ``identified`` is false if ``und`` wins or
    if there is no text to identify: null, empty, or without letters.
    Repeated rows each get a result.
    """
    shared_dir(rows.sparkSession)
    import_path_for_workers(rows.sparkSession)
    languages = model.languages
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def text_evidence(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.evidence)

    def says(code: str) -> Column:
        """Log-likelihood of a declaration under each language; a code we don't know says nothing."""
        code = F.lower(F.regexp_extract(F.coalesce(F.col(code), F.lit("")), "^[A-Za-z]+", 0))  # "pt-BR" is "pt"
        wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)
        return F.array(*(
            F.when(~code.isin(languages), 0.0).when(code == lang, float(np.log(DECLARED_RIGHT))).otherwise(float(np.log(wrong)))
            for lang in languages))

    domain = F.regexp_extract("host", r"([^.]+(?:\.[^.]+)?)$", 1)
    fused_logs = F.transform("from_text", lambda x, i: x + F.col("from_markup")[i] + F.when(
        i == len(languages) - 1, float(np.log(UNDETERMINED_PRIOR))).otherwise(0.0))
    judged = rows.select(
        "id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce(domain, F.lit("")).alias("domain"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letters"),
        text_evidence(F.coalesce("text", F.lit(""))).alias("from_text"), says("declared").alias("from_markup"),
        F.coalesce(F.lower("suffix"), F.lit("")).alias("suffix"),
    ).select("id", "host", "domain", "suffix", "has_letters", fused_logs.alias("logs"))
    judged = _with_probabilities(judged, "logs", "own").checkpoint()
    # Expected pages per language, summed per host, domain and table.
    sums = [F.sum(F.col("own")[i]).alias(f"n{i}") for i in range(len(languages))]
    by_host = judged.groupBy("domain", "host").agg(*sums)
    level = lambda *keys: by_host.groupBy(*keys).agg(F.array(*(F.sum(f"n{i}") for i in range(len(languages)))).alias("n"))
    whole = level().first()["n"]
    if whole[0] is None:
        whole = [1.0] * len(languages)
    everywhere = F.array(*(F.lit((x + 1.0) / (sum(whole) + len(whole))) for x in whole))
    smooth = lambda n, wider: F.transform(n, lambda x, i: (x + PRIOR_PAGES * wider[i]) / (F.col("all") + PRIOR_PAGES))
    domains = level("domain").withColumn("all", _total("n")).select("domain", smooth(F.col("n"), everywhere).alias("wider"))
    hosts = level("domain", "host").join(domains, "domain").select("host", F.col("n").alias("pages"), "wider")
    # A page is no evidence about itself, so its own share leaves the counts of its host and suffix.
    without_own = lambda pages: F.transform(pages, lambda x, i: F.greatest(x - F.col("own")[i], F.lit(0.0)))
    others = without_own("pages")
    # A suffix speaks for the languages that are commoner below it than elsewhere, whatever its letters mean.
    suffixes = judged.where("suffix <> ''").groupBy("suffix").agg(F.array(*sums).alias("pages"))
    told = judged.join(suffixes, "suffix", "left").withColumn("n", without_own("pages")).withColumn("all", _total("n")).withColumn(
        "from_suffix", F.zip_with(smooth(F.col("n"), everywhere), everywhere, lambda x, usual: F.log(x / usual)))
    judged = told.withColumn("logs", F.when(F.col("pages").isNull(), F.col("logs")).otherwise(
        F.zip_with("logs", "from_suffix", lambda x, y: x + y))).drop("pages", "n", "all", "from_suffix")
    fused = judged.join(hosts, "host").withColumn("others", others).withColumn("all", _total("others")).withColumn(
        "prior", smooth(F.col("others"), F.col("wider"))
    ).withColumn("fused", F.zip_with("logs", "prior", lambda x, p: x + F.log(p))).select("id", "has_letters", "fused")
    fused = _with_probabilities(fused, "fused", "p")
    best = F.array_position("p", F.array_max("p")).cast("int")
    return fused.select(
        "id", F.element_at(F.array(*map(F.lit, languages)), best).alias("lang"), F.array_max("p").alias("probability"), "has_letters",
    ).select("id", "lang", "probability", (F.col("has_letters") & (F.col("lang") != UNDETERMINED)).alias("identified"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """``id, text, declared, suffix, host`` of ``pages(id, url, html)``: visible text and declarations."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&\w+;", " ")
    domain = F.regexp_extract("url", r"(?i)^\w+://[^/?#]*(\.[a-z]+)(?::\d+)?(?:[/?#]|$)", 1)
    folder = F.regexp_extract("url", r"(?i)^\w+://[^/?#]+(/[a-z]{2})(?:[/?#-]|$)", 1)
    return pages.select(
        "id", visible.alias("text"), F.regexp_extract("html", r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z-]+)""", 1).alias("declared"),
        F.when(folder != "", folder).otherwise(domain).alias("suffix"),
        F.lower(F.regexp_extract("url", r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias("host"))


def document_evidence(documents: DataFrame) -> DataFrame:
    """``id, text, declared, suffix, host`` of ``documents(id, text, lang, source)``.

    A document's ``lang`` is what its source declared, and the source plays the host.
    """
    return documents.select("id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"),
                            F.col("source").alias("host"))


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document and every web page, with its probability.

    Rows of documents carry ``doc_id``, rows of pages ``page_id``.
    """
    documents = load_table(spark, root, "documents")
    pages = spark.read.parquet(table_path(root, "pages"))
    none = F.lit(None).cast("long")
    both = document_evidence(documents.withColumn("id", F.struct("doc_id", none.alias("page_id")))).union(
        page_evidence(pages.withColumn("id", F.struct(none.alias("doc_id"), "page_id"))))
    return identify_languages(both, train_trigrams(documents)).select("id.*", "lang", "probability", "identified")
