"""Finding benchmark passages in training text with a positional inverted index.

For each window of benchmark words, the terms that are rarest in the training text
decide where to look. The index stores the postings of those terms alone: document,
position, and the words around it. A window's posting lists, each moved back by its
term's offset in the window, name the places where the window could start, and the
places that two of the lists agree on are matches. An exact phrase needs two terms.
A changed one may lack any of its words, so it is sought by the pairs of three.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.lookups import small_or_shuffled
from moodscope.llm.tables import written
from moodscope.sources.tables import load_table, shared_dir, table_path

WINDOW = 10
NEAR = 1  # words by which the distance of two rare terms may differ from the benchmark's
LEAST_SHARE = 0.8  # of a window's different words, for a passage with changed words
# ASCII characters other than letters and digits separate words; all non-ASCII ones belong to words.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column | str) -> Column:
    """Words of a text, with A-Z lower-cased; null for a null text."""
    spaced = F.translate(text, UPPER + SEPARATORS, UPPER.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``window_id, item_id, terms``: each run of ``window`` words of an item.

    A shorter item is one window, an item without words has none. Equal windows
    share a ``window_id``.
    """
    words = items.select("item_id", words_of("text").alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - window, F.lit(0)))
    return words.select("item_id", "w", F.explode(starts).alias("s")).select(
        "item_id", F.slice("w", F.col("s") + 1, F.lit(window)).alias("terms")
    ).distinct().withColumn("window_id", F.xxhash64("terms"))


def rarest_terms(texts: DataFrame, windows: DataFrame, n_terms: int = 2) -> DataFrame:
    """``window_id, terms, term, offset, others``: the ``n_terms`` rarest terms of each distinct window.

    They are those that occur least often in ``texts(words)``, but do occur; the last
    term of a tie wins. ``others`` has the words of the window's other rare terms. Windows
    of several words with fewer than two that occur are left out, as nothing can be near them.
    """
    distinct = windows.select("window_id", "terms").dropDuplicates(["window_id"])
    vocabulary = small_or_shuffled(distinct.select(F.explode("terms").alias("word")).select(F.xxhash64("word").alias("term")).distinct())
    # The outer form keeps Spark from testing, and so computing, the words twice.
    found = texts.select(F.explode_outer("words").alias("word")).select(F.xxhash64("word").alias("term")).join(
        vocabulary, "term", "left_semi").groupBy("term").agg(F.count("*").alias("n"))
    by_count = F.sort_array(F.collect_list(F.struct("n", (-F.col("offset")).alias("back"), "term", "word")))
    rarest = distinct.select("window_id", F.posexplode("terms").alias("offset", "word")).withColumn(
        "term", F.xxhash64("word")).join(found, "term").groupBy("window_id").agg(F.slice(by_count, 1, n_terms).alias("rarest"))
    others = F.transform(F.filter("rarest", lambda r: r["back"] != F.col("one.back")), lambda r: r["word"])
    return rarest.join(distinct, "window_id").where("size(terms) = 1 OR size(rarest) > 1").select(
        "window_id", "terms", "rarest", F.explode("rarest").alias("one")).select(
        "window_id", "terms", F.col("one.term").alias("term"), (-F.col("one.back")).alias("offset"), others.alias("others"))


def positional_index(texts: DataFrame, terms: DataFrame, window: int = WINDOW) -> DataFrame:
    """``term, text_id, at, around``: postings of ``terms(term)`` in ``texts(text_id, words)``.

    ``around`` holds up to ``window - 1`` words on both sides. The index is
    written to shared storage, so queries read it instead of the texts.
    """
    reach = window - 1
    begin = F.greatest(F.col("at") - reach, F.lit(0))
    postings = texts.select("text_id", "words", F.posexplode_outer("words").alias("at", "word")).withColumn(
        "term", F.xxhash64("word")).join(small_or_shuffled(terms), "term")
    around = F.slice("words", begin + 1, F.col("at") + window - begin)
    return written(postings.select("term", "text_id", "at", around.alias("around")), "postings")


def find_windows(index: DataFrame, queries: DataFrame, window: int = WINDOW, near: int = 0, least_share: float = LEAST_SHARE) -> DataFrame:
    """``text_id, window_id, start, length, exact, share, n_shared`` for the places where windows occur.

    Exact phrases always count. With ``near`` above 0, so do places where two of the
    rare terms stand up to ``near`` words closer or farther apart than in the
    window, if at least ``least_share`` of the window's different words stand at the
    place, or up to ``near`` words beside it; ``exact`` is false for these, and ``share``
    and ``n_shared`` tell how many do. The index must be made for windows of ``window + near`` words.
    """
    beside = [F.coalesce(F.array_contains("around", F.get("others", F.lit(i))), F.lit(False)) for i in (0, 1)]
    begin = F.least("at", F.lit(window + near - 1)) - F.col("offset")  # of the window within around
    exact = (begin >= 0) & (F.slice("around", F.greatest(begin, F.lit(0)) + 1, F.size("terms")) == F.col("terms"))
    from_word = F.greatest(begin - near, F.lit(0))
    there = F.slice("around", from_word + 1, F.greatest(begin + F.size("terms") + near - from_word, F.lit(0)))
    n_shared = F.size(F.array_intersect("terms", there))
    share = n_shared / F.size(F.array_distinct("terms"))
    # The words around a posting already tell most chance meetings from matches, before anything is shuffled.
    likely = index.join(small_or_shuffled(queries), "term").where((F.size("terms") == 1) | beside[0] | beside[1]).where(
        share >= least_share if near else exact)
    starts = written(likely.select("text_id", "window_id", (F.col("at") - F.col("offset")).alias("start"), "offset",
                                   F.size("terms").alias("length"), exact.alias("exact"), share.alias("share"), n_shared.alias("n_shared")), "starts")
    other = starts.select(F.col("text_id").alias("_text"), F.col("window_id").alias("_window"), F.col("offset").alias("_offset"),
                          F.explode(F.sequence(F.col("start") - near, F.col("start") + near)).alias("_start"))
    agreed = (F.col("text_id") == F.col("_text")) & (F.col("window_id") == F.col("_window")) & (F.col("start") == F.col("_start"))
    return starts.join(other, agreed & ((F.col("offset") != F.col("_offset")) | (F.col("length") == 1)), "left_semi").drop(
        "offset").dropDuplicates(["text_id", "window_id", "start"])


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW, near: int = NEAR) -> DataFrame:
    """``doc_id, text_id, n_words, n_hit, items, n_near, near_items, near_share, near_words`` of every row of ``documents``.

    ``n_hit`` counts the words that lie inside an occurrence of any window of
    ``items(item_id, text)``, and ``items`` lists the ids of the items whose windows occur.
    ``n_near`` counts the places that have most of a window's words, its rare ones about as far apart
    as there, but not the exact phrase (see ``find_windows``); ``near_items`` lists their items, and
    ``near_share`` is the largest share of a window's words at such a place (0 without one), near 1
    for a copy with a word added, removed or replaced. ``near_words`` is the largest number of
    different words of a window at such a place, which tells a changed passage from a short phrase. Null
    and empty texts have no words, items without words match nothing, and a null ``item_id`` is not listed. Repeated rows each get the same result. ``text_id`` is a
    hash of the row's id and text.
    """
    shared_dir(documents.sparkSession)
    text_id = F.xxhash64("doc_id", "text").alias("text_id")
    texts = documents.select(text_id, words_of("text").alias("words"))
    windows = item_windows(items, window).checkpoint()
    queries = rarest_terms(texts, windows, 3 if near else 2).checkpoint()
    index = positional_index(texts, queries.select("term").distinct(), window + near)
    places = find_windows(index, queries, window, near).checkpoint()
    inside = F.array_distinct(F.flatten(F.transform(
        F.collect_set(F.when(F.col("exact"), F.struct("start", "length"))), lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))
    hits = places.groupBy("text_id").agg(
        F.size(inside).cast("long").alias("n_hit"), F.count_if(~F.col("exact")).alias("n_near"),
        *(F.max(F.when(~F.col("exact"), F.col(c))).alias(name) for c, name in (("share", "near_share"), ("n_shared", "near_words"))))
    # Few windows are in many documents and few documents have many windows, so this join stays small.
    ids = lambda which: F.sort_array(F.collect_set(F.when(which, F.col("item_id").cast("string"))))
    named = places.select("text_id", "window_id", "exact").distinct().join(small_or_shuffled(windows.select("window_id", "item_id")), "window_id").groupBy(
        "text_id").agg(ids(F.col("exact")).alias("items"), ids(~F.col("exact")).alias("near_items"))
    counted = documents.select("doc_id", text_id, F.coalesce(F.size(words_of("text")), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(hits.join(named, "text_id", "left"), "text_id", "left").select(
        "doc_id", "text_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"), F.coalesce("near_share", F.lit(0.0)).alias("near_share"),
        F.coalesce("near_words", F.lit(0)).alias("near_words"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat benchmark passages, of which items, and what comes near them."""
    items = spark.read.parquet(table_path(root, "benchmark"))
    found = contamination(load_table(spark, root, "documents"), items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "n_near", F.size("near_items").cast("long").alias("n_near_items"), "near_share")
