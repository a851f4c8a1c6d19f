"""Removal of lines that repeat, exactly or nearly, within and across documents.

Runs entirely on built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from storepulse.llm.linking import link_groups, possibly_among
from storepulse.llm.storage import stored

#: Linked lines need this share of the longer line's words unedited. Another word in place of
#: one shares some letters with it, so this is about nine tenths of the characters.
EDIT_SIMILARITY = 0.85
#: In lines with fewer words than this all words vote, else those of over three letters, which common short ones would drown.
FEW_WORDS = 14
#: A line has so many SimHash blocks at most, each of the votes that fall into it.
BLOCKS = 8
#: Votes are dealt to so many parts, or twice, four times as many in lines with more of them; the first BLOCKS parts are the blocks.
PARTS = 8
#: With fewer votes than this, blocks overlap: each holds two of four parts, so that it has enough of them.
FEW_VOTES = 8
#: Classes of places by which lines are sorted out before their texts are shuffled.
PLACE_CLASSES = 1 << 22
#: Characters that count as space at a line's ends.
SPACES = " \t\r\x0b\x0c"

#: Counters for every fourth bit of a hash, in one number, which counts the votes as well from this bit on.
_COUNTERS, _VOTES = 0x0011111111111111, 56
#: For each of the four parts, the overlapping blocks that hold it, as bits.
_OVERLAPS = [sum(1 << n for n, pair in enumerate([(0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (2, 3)]) if part in pair) for part in range(4)]


def _block(i: int) -> str:
    """Block i: its number and kind, and the bits that most of its votes' hashes have; null with under two votes."""
    votes = f"shiftrightunsigned(v{i}_0, {_VOTES})"
    raised = f"(7L - {votes} div 2) * {_COUNTERS}L"
    bits = [f"shiftleft(shiftrightunsigned((v{i}_{j} + {raised}) & {_COUNTERS << 3}L, 3), {j})" for j in range(3)]
    return f"if({votes} > 1, xxhash64({i}, parts, {' | '.join(bits)}), null)"


def _word_codes() -> Column:
    """The line as a text with one character for each word, 49,152 different ones, so that word edits can be counted."""
    codes = F.expr("transform(split(line, ' '), w -> hex(pmod(hash(w), 49152) + 4096))")
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _alike(a: str, b: str) -> str:
    """Whether the word codes of two rows are EDIT_SIMILARITY alike."""
    most = f"int(floor(greatest(length({a}.text), length({b}.text)) * {1 - EDIT_SIMILARITY:.4f}D + 1e-9D))"
    return f"levenshtein({a}.text, {b}.text, {most}) >= 0"


def _near(a: str, b: str) -> str:
    """Whether two lines can be alike by their numbers of words and their votes; a and b stand before the columns' names.

    An edited word takes one vote at most and adds one, each of which changes one bit of `voted`.
    """
    edits = f"floor(greatest({a}n_words, {b}n_words) * {1 - EDIT_SIMILARITY:.4f}D + 1e-9D)"
    return f"abs({a}n_words - {b}n_words) <= {edits} and bit_count({a}voted ^ {b}voted) <= 2 * {edits}"


def split_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line) of every line that is not blank, lower-cased and without space at its ends."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line"))
    return lines.withColumn("line", F.btrim("line", F.lit(SPACES))).where("line != ''")


def fingerprint_lines(docs: DataFrame) -> DataFrame:
    """(line, n_words, voted, keys) of every different line in which a word can be edited within EDIT_SIMILARITY.

    `line` is the hash of the line, `keys` its SimHash, cut into blocks. A block holds the
    votes of the words that their hashes deal to it: two to four of them, so that most
    edits leave some block as it is. Of a long line, BLOCKS of the blocks are kept.
    `voted` has a bit set for each vote; different ones may share it.
    """
    lines = split_lines(docs).select("doc_id", "line_no", F.xxhash64("line").alias("line"), F.split("line", " ").alias("words"))
    lines = lines.withColumn("n_words", F.size("words"))
    # Without votes, no row comes of a line; a filter would split all lines once more.
    editable = f"floor(n_words * {1 - EDIT_SIMILARITY:.4f}D + 1e-9D) > 0"
    votes = f"if(n_words < {FEW_WORDS}, if({editable}, words, array()), filter(words, w -> length(w) > 3))"
    votes = f"array_distinct(transform({votes}, w -> xxhash64(w)))"
    lines = lines.select("doc_id", "line_no", "line", "n_words", F.expr(votes).alias("votes"))
    doubled = f"int(floor(log2(greatest(size(votes), {2 * PARTS}) / {2 * PARTS}D)))"
    parts = F.expr(f"if(n_words < {FEW_WORDS} or size(votes) < {FEW_VOTES}, 4, shiftleft({PARTS}, {doubled}))")
    lines = lines.withColumn("parts", parts)
    # Written so that Spark finds nothing to test before the lines' words become rows: it would compute the votes twice.
    words = lines.select("doc_id", "line_no", "line", "n_words", "parts", F.explode_outer("votes").alias("h"))
    words = words.withColumn("part", F.expr(f"coalesce(int(pmod(h, parts)), {BLOCKS})")).where(F.col("part") < BLOCKS)
    overlapping = " ".join(f"when {part} then {bits}" for part, bits in enumerate(_OVERLAPS))
    words = words.withColumn("blocks", F.expr(f"if(parts = 4, case part {overlapping} end, shiftleft(1, part))"))
    # The lowest bits have dealt the words out already.
    words = words.withColumns({f"b{j}": F.expr(f"shiftrightunsigned(h, {j + 4}) & {_COUNTERS}L | {0 if j else 1 << _VOTES}L") for j in range(3)})
    sums = [F.expr(f"sum(if((blocks & {1 << i}) != 0, b{j}, 0L))").alias(f"v{i}_{j}") for i in range(BLOCKS) for j in range(3)]
    counted = words.groupBy("doc_id", "line_no", "line", "n_words", "parts").agg(F.bit_or(F.expr("shiftleft(1L, int(shiftrightunsigned(h, 58)))")).alias("voted"), *sums)
    # Single numbers, as Spark would have to sort the lines to reduce arrays.
    blocks = counted.select("line", "n_words", "voted", *[F.expr(_block(i)).alias(f"key{i}") for i in range(BLOCKS)])
    different = blocks.groupBy("line").agg(F.min("n_words").alias("n_words"), F.min("voted").alias("voted"), *[F.min(f"key{i}").alias(f"key{i}") for i in range(BLOCKS)])
    return different.select("line", "n_words", "voted", F.array_compact(F.array(*[f"key{i}" for i in range(BLOCKS)])).alias("keys"))


def _linked_roots(blocks: DataFrame) -> DataFrame:
    """Pairs (a, b) of roots that connect what the links between the lines of two blocks (xs, ys) connect.

    Roots are first put into groups, so that very many alike lines give a few pairs for each line, not all their pairs.
    """
    # A block that meets itself has each pair twice.
    once = "(xs[0].id != ys[0].id or x.id < y.id)"
    link = f"x.root != y.root and {once} and {_near('x.', 'y.')} and {_alike('x', 'y')}"
    linked = f"filter(transform(xs, x -> array_distinct(concat(array(x.root), filter(ys, y -> {link}).root))), r -> size(r) > 1)"
    joined = "array_distinct(flatten(concat(array(r), filter(groups, g -> arrays_overlap(g, r)))))"
    groups = f"concat(filter(groups, g -> not arrays_overlap(g, r)), array({joined}))"
    found = blocks.select(F.explode(F.expr(f"aggregate({linked}, cast(array() as array<array<bigint>>), (groups, r) -> {groups})")).alias("roots"))
    return found.select(F.col("roots")[0].alias("a"), F.explode(F.expr("slice(roots, 2, size(roots))")).alias("b"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with each repeated line kept only where it occurs first: (doc_id, text, n_lines, n_removed).

    Lines are repeats if they are equal after normalising, or if they share a block of
    their SimHash and an edit similarity of EDIT_SIMILARITY in words confirms it; groups are
    what such links connect. Of each group, the line with the smallest doc_id and line
    number stays. Blank lines stay as they are. A null text stays null and has
    no lines. `docs` needs unique `doc_id` and `text`; other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    present = docs.where("text is not null")
    lines = stored(split_lines(present).withColumn("line", F.xxhash64("line")))
    distinct = lines.groupBy(F.col("line").alias("id")).agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"))
    distinct = stored(distinct.select("id", "n", "first.*"))
    items = stored(fingerprint_lines(present).withColumnRenamed("line", "id"))

    def texts(rows: DataFrame) -> DataFrame:
        place = F.xxhash64("doc_id", "line_no").alias("place")
        # Each line is read where it occurs first.
        firsts = rows.join(distinct.select("id", place), "id")
        found = split_lines(docs).select(place, "line")
        return firsts.join(possibly_among(found, "place", firsts.select("place"), PLACE_CLASSES).select("place", _word_codes().alias("text")), "place").drop("place")

    def confirm(pairs: DataFrame) -> DataFrame:
        found = stored(texts(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()))
        for side in "ab":
            pairs = pairs.join(found.select(F.col("id").alias(side), F.struct("text").alias(f"of_{side}")), side)
        return pairs.where(_alike("of_a", "of_b")).select("a", "b")

    groups = link_groups(items, "keys", ["n_words", "voted"], _near, texts, confirm, _linked_roots)
    repeated = distinct.join(groups, "id", "left").where("n > 1 or root is not null")
    repeated = repeated.withColumn("root", F.coalesce("root", "id"))
    keepers = repeated.groupBy("root").agg(F.min(F.struct("doc_id", "line_no")).alias("keeper"))
    repeated = repeated.select("id", "root").join(keepers, "root").select(F.col("id").alias("line"), "keeper")
    removed = lines.join(repeated, "line").where(F.struct("doc_id", "line_no") != F.col("keeper"))
    removed = removed.groupBy("doc_id").agg(F.collect_list("line_no").alias("removed"))

    every = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), "removed")
    text = F.array_join(F.transform(kept, lambda i: F.get(F.col("every"), i)), "\n")
    return docs.join(removed, "doc_id", "left").withColumn("every", every).select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(text).alias("text"),
        F.coalesce(F.size("every"), F.lit(0)).alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("n_removed"),
    )
