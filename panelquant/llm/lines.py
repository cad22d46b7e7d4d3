"""Drop lines that repeat, exactly or nearly, across a corpus.

Lines are compared without case and punctuation, and edits are counted in
words. A few edits leave some pairs of neighbouring words as they are. If all
word pairs are put in one order, the same for every line, then two lines that
are alike share a pair among the first of each, and about two fifths of a line's
pairs are enough for a similarity of 0.8. Lines meet by these pairs, so none
that are alike are missed. Long pairs come first in the order: they are rarer
than short ones, so fewer unrelated lines meet.

Lines that meet are linked if their edit similarity is high enough. Of each
connected group one occurrence stays, the first by document id and position.

For the built-in edit distance each word is spelled as one character, so that it
compares sequences of words. Everything here is a Spark SQL expression, join or
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelquant.llm.components import connected_components
from panelquant.session import cut_lineage

#: Numbers of 64 bits that tell which words a line holds an odd number of times.
ODD_WORDS = ("odd_0", "odd_1", "odd_2", "odd_3")


def _plain_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``copy`` (hash of the text), ``pos``, ``line`` (hash) and ``plain`` of all lines with a word."""
    text = F.col(f"`{text_col}`").cast("string")
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}\n]+", " ")
    # What is computed beside an explode runs once for every row it makes, so all of it comes before. An inner
    # explode would also be guarded by a filter on the array, which splits every text a second time.
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("copy"), F.split(plain, "\n").alias("lines"))
    lines = docs.select("id", "copy", F.posexplode_outer("lines").alias("pos", "plain"))
    lines = lines.select("id", "copy", "pos", F.trim("plain").alias("plain")).where("plain <> ''")
    return lines.select("id", "copy", "pos", F.xxhash64("plain").alias("line"), "plain")


def _line_prints(lines: DataFrame, least_words: int, similarity: float) -> DataFrame:
    """Every different line with ``n_words``, ``spelled`` (a character per word), ``ODD_WORDS`` and ``keys``.

    An edit adds at most one word pair to those that a line does not share for
    each of the two words beside it, so two lines of up to ``n`` words that differ
    in ``k`` edits lack at most ``2 k`` pairs of each other. A line one word short
    of a length that allows another edit lacks one less than that length does.
    Below a similarity of 0.75 edits could touch every pair of a short line; there
    single words are the keys, of which each edit takes one.
    """
    once = lines.select("line", "plain").where(F.size(F.split("plain", " ")) >= least_words).dropDuplicates(["line"])
    words = once.select("line", F.split("plain", " ").alias("words"))
    # The upper bits hold the length of a word, the lower ones its hash.
    hashed = words.select("line", F.size("words").alias("n_words"), F.expr(
        "transform(words, w -> shiftleft(least(length(w), 1000L), 52) | shiftrightunsigned(xxhash64(w), 12))").alias("h"))
    allowed = 1 - similarity
    if allowed <= 0.25:
        keys = """zip_with(slice(h, 1, n_words - 1), slice(h, 2, n_words), (a, b) -> shiftleft(
            shiftrightunsigned(a, 52) + shiftrightunsigned(b, 52), 52) | shiftrightunsigned(xxhash64(a, b), 12))"""
        lacking = f"greatest(2 * {_edits('n_words', allowed)}, 2 * {_edits('n_words + 1', allowed)} - 1)"
    else:
        keys, lacking = "h", _edits("n_words", allowed)
    odd = [F.expr(f"aggregate(h, 0L, (x, w) -> x ^ shiftleft(if((shiftright(w, 6) & 3) = {i}, 1L, 0L), cast(w & 63 as int)))")
           .alias(name) for i, name in enumerate(ODD_WORDS)]
    return hashed.select(
        "line", "n_words", *odd,
        F.expr("array_join(transform(h, w -> chr(w % 255 + 1)), '')").alias("spelled"),
        F.expr(f"slice(sort_array(array_distinct({keys}), false), 1, {lacking} + 1)").alias("keys"))


def _edits(n_words: str, allowed: float) -> str:
    """SQL for the most edits of a line of ``n_words`` if a share of ``allowed`` words may differ."""
    return f"cast(floor({allowed!r}D * ({n_words}) + 1e-9D) as int)"


def _long_enough(similarity: float) -> str:
    """SQL for whether the lengths of the lines ``a`` and ``b`` allow the similarity."""
    return f"abs(a.n_words - b.n_words) <= {_edits('greatest(a.n_words, b.n_words)', 1 - similarity)}"


def _words_allow(similarity: float) -> str:
    """SQL for whether the words of the lines ``a`` and ``b`` allow the similarity.

    An edit changes at most two of the bits for words of odd number, or one if it changes the length.
    """
    differing = " + ".join(f"bit_count(a.{c} ^ b.{c})" for c in ODD_WORDS)
    most = _edits("greatest(a.n_words, b.n_words)", 1 - similarity)
    return f"{differing} <= 2 * {most} - abs(a.n_words - b.n_words)"


def _alike(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` of lines ``x`` and ``y`` whose edit similarity is high enough."""
    whole = F.struct("n_words", *ODD_WORDS, "spelled")
    a, b = (lines.select(F.col("line").alias(end), whole.alias(side)) for end, side in (("x", "a"), ("y", "b")))
    most = _edits("greatest(a.n_words, b.n_words)", 1 - similarity)
    return pairs.join(a, "x").join(b, "y").where(
        f"{_words_allow(similarity)} and levenshtein(a.spelled, b.spelled, {most}) >= 0").select("x", "y")


def _line_links(lines: DataFrame, similarity: float) -> DataFrame:
    """Links between different lines that connect all that are alike.

    Each line with a key is compared with the first line that has it. Then lines
    that share a key but are not connected by these links are compared. Most keys
    belong to one line only, so keys are shuffled with little more than the line's
    hash, and what a comparison needs is joined to those that remain.
    """
    keys = lines.select(F.explode("keys").alias("key"), F.struct("line", "n_words").alias("b"))
    same = Window.partitionBy("key")
    members = cut_lineage(keys.withColumn("a", F.min("b").over(same)).withColumn("n", F.count("*").over(same))
                          .where("n > 1"), "line-keys")
    first = members.where(f"a.line <> b.line and {_long_enough(similarity)}").select(
        F.col("a.line").alias("x"), F.col("b.line").alias("y")).distinct()
    linked = cut_lineage(_alike(first, lines, similarity), "first-links")
    # Only lines that are not connected yet remain to be compared. Of each key, those of the largest group are so already.
    groups = connected_components(linked)
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    groups = groups.join(sizes, "component").withColumnRenamed("node", "line")
    rest = members.where("n > 2 and a.line <> b.line").select("key", "b.line").join(groups, "line", "left").select(
        "key", "line", F.struct(F.coalesce("size", F.lit(1)), F.coalesce("component", "line")).alias("group"))
    rest = rest.withColumn("largest", F.max("group").over(same)).withColumn("least", F.min("group").over(same)).where(
        "least <> largest").drop("least")
    rest = cut_lineage(rest.join(lines.select("line", F.struct("line", "n_words", *ODD_WORDS).alias("b")), "line")
                       .drop("line"), "unconnected-keys")
    apart = rest.where("group <> largest").select("key", F.col("b").alias("a"), F.col("group").alias("other_group"))
    others = apart.join(rest, "key").where(
        f"group <> other_group and {_long_enough(similarity)} and {_words_allow(similarity)}").select(
        F.least("a.line", "b.line").alias("x"), F.greatest("a.line", "b.line").alias("y")).distinct()
    return linked.unionAll(_alike(others, lines, similarity))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 5,
                   similarity: float = 0.8) -> DataFrame:
    """Lines to drop: ``id``, ``copy`` (hash of the text) and their positions ``dropped``, from 0.

    Lines of fewer than ``least_words`` repeat only where all their words are
    equal. Lines without a word are never dropped. Rows equal
    in id and text count as one document. Documents that keep all lines are left
    out; so are null texts.
    """
    plain = _plain_lines(docs, id_col, text_col)
    prints = cut_lineage(_line_prints(plain, least_words, similarity), "lines")
    groups = connected_components(_line_links(prints, similarity))
    occurrences = cut_lineage(plain.drop("plain"), "places").join(
        groups.select(F.col("node").alias("line"), "component"), "line", "left").select(
        F.coalesce("component", "line").alias("group"), F.struct("id", "copy", "pos").alias("place"))
    kept = occurrences.groupBy("group").agg(F.min("place").alias("kept"), F.count("*").alias("n")).where("n > 1")
    dropped = occurrences.join(kept, "group").where("place <> kept")
    return dropped.groupBy("place.id", "place.copy").agg(F.sort_array(F.collect_list("place.pos")).alias("dropped"))


def _with_dropped(docs: DataFrame, rows: DataFrame, id_col: str, text_col: str, dropped: str) -> DataFrame:
    """``docs`` with the positions of their repeated lines as column ``dropped``, else null."""
    rows = rows.select(F.col("id").alias(f"{dropped}_id"), F.col("copy").alias(f"{dropped}_copy"), F.col("dropped").alias(dropped))
    same = F.col(f"`{id_col}`").eqNullSafe(F.col(f"{dropped}_id")) & (
        F.xxhash64(F.col(f"`{text_col}`").cast("string")) == F.col(f"{dropped}_copy"))
    return docs.join(rows, same, "left")


def line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 5,
                similarity: float = 0.8) -> DataFrame:
    """``id``, ``n_lines`` and ``dropped`` (positions of the lines that repeat) of every input row."""
    text = F.col(f"`{text_col}`").cast("string")
    sizes = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("copy"),
                        F.coalesce(F.regexp_count(text, F.lit("\n")) + 1, F.lit(0)).alias("n_lines"))
    rows = repeated_lines(docs, id_col, text_col, least_words, similarity)
    found = sizes.join(rows.withColumnRenamed("id", "_id"),
                       sizes["id"].eqNullSafe(F.col("_id")) & (sizes["copy"] == rows["copy"]), "left")
    return found.select("id", "n_lines", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 5,
                        similarity: float = 0.8) -> DataFrame:
    """The documents, all columns, without repeated lines.

    Texts that lose no line stay as they are, null included. Documents that lose
    every line with a word are dropped. Rows equal in id and text lose the same
    lines; an empty table stays empty.
    """
    rows = repeated_lines(docs, id_col, text_col, least_words, similarity)
    dropped = "_" * max(map(len, docs.columns)) + "_dropped"  # longer than every column, so it clashes with none
    kept = F.array_join(F.filter(F.split(F.col(f"`{text_col}`"), "\n"),
                                 lambda line, i: ~F.array_contains(dropped, i)), "\n")
    text = F.when(F.col(dropped).isNull(), F.col(f"`{text_col}`")).otherwise(kept)
    cut = _with_dropped(docs, rows, id_col, text_col, dropped).withColumn(text_col, text)
    return cut.where(F.col(dropped).isNull() | F.col(f"`{text_col}`").rlike(r"[\p{L}\p{N}]")).select(
        *[f"`{c}`" for c in docs.columns])
