"""Line-first text cleaning, in Spark expressions only.

Rules judge each line by what holds in any language: how much of it is letters or
punctuation, and whether it reads like a menu, a navigation bar or a notice.
Failing lines are removed. A document is rejected
when it loses more than half of its text that way, when it is very short, or
when most of it repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_signals.llm import native_text

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_LOST_PERCENT = 50

# A line fails when punctuation and symbols, but for the first three, are more than a sixth of what it holds.
FREE_MARKS = 3
CONTENT_PER_MARK = 6
# A line fails when fewer than a third of its characters are letters: figures, rules, codes.
LENGTH_PER_LETTER = 3
# A line fails as a menu entry or button when it is that short and no punctuation closes it.
MENU_WORDS = 3
MENU_CHARS = 40
# A line is a navigation bar when there is a separator for every three words, or more.
SEPARATORS = r"(?:^|\s)(?:\||»|›|>|·|•)(?=\s|$)"
# Legal marks, links and the wording of notices. A line fails when there is one for every twenty words, or more;
# a longer line that mentions one is prose.
NOTICES = (
    r"(?i)[©®]|\(c\) ?[12][0-9]{3}|\bhttps?://|"
    r"\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|accept (?:all )?cookies|"
    r"enable javascript|subscribe to our newsletter|skip to (?:main )?content|"
    r"alle rechte vorbehalten|datenschutzerkl[äÄ]rung|tous droits r[éÉ]serv[éÉ]s|politique de confidentialit[éÉ]|"
    r"todos los derechos reservados|pol[íÍ]tica de privacidad)"
)


def failing(line: Column) -> Column:
    """Whether a line breaks a rule. Blank lines pass."""
    content = F.btrim(line, F.lit(native_text.BLANKS))
    n_words = F.size(F.split(content, native_text.BETWEEN_WORDS))
    letters = F.length(F.regexp_replace(content, r"[^\p{L}\p{M}]+", ""))
    marks = F.length(F.regexp_replace(content, r"[\p{L}\p{M}\p{N}\s]+", ""))
    menu_entry = (n_words <= MENU_WORDS) & (F.length(content) <= MENU_CHARS) & ~content.rlike(r"\p{P}$")
    return (F.length(content) > 0) & (
        menu_entry
        | ((marks - FREE_MARKS) * CONTENT_PER_MARK > letters + marks)
        | (letters * LENGTH_PER_LETTER < F.length(content))
        | ((F.regexp_count(content, F.lit(SEPARATORS)) * 3 >= n_words) & ~content.contains("«"))
        | (F.regexp_count(content, F.lit(NOTICES)) * 20 >= n_words)
    )


def repeated_words(words: Column) -> Column:
    """Number of words inside a three-word window that occurs more than once.

    One array of hashes per text tells whether any window repeats. If so, it is
    sorted together with each window's place, so repeats end up side by side.
    """

    def hashed(found: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(found) - 3, F.lit(0)))
        return F.transform(places, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(3)]))

    def placed(hashes: Column) -> Column:
        return F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))

    def covered(windows: Column) -> Column:
        same = lambda x, i: F.coalesce(x["hash"] == F.get(windows, i)["hash"], F.lit(False))
        repeats = F.filter(windows, lambda x, i: same(x, i + 1) | same(x, i - 1))
        spans = F.transform(repeats, lambda x: F.array(*[x["place"] + k for k in range(3)]))
        return F.size(F.array_distinct(F.flatten(spans)))

    def counted(hashes: Column) -> Column:
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, native_text.bound(placed(hashes), covered)).otherwise(0)

    return native_text.bound(native_text.bound(words, hashed), counted)


def measured(docs: DataFrame) -> DataFrame:
    """Counts, cleaned text and verdict for every document.

    Returns the document's row as struct ``doc`` and:

    - n_words, word_chars (characters in words), n_symbols (``#*$%&|<>``);
    - n_dup_lines: lines with a word that equal an earlier one;
    - n_repeat_words: words inside a three-word window that occurs more than once;
    - clean_text: the lines that pass every rule (null text: null);
    - base_failed: too few words or too much repetition;
    - kept: neither that nor too much text lost.

    A null text counts as empty. Rows are judged alone, so repeats get equal results.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    rows = (
        docs.select(F.struct("*").alias("doc"))
        .withColumn("words", native_text.words(text))
        .withColumn("lines", F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(native_text.BLANKS))) > 0))
    )
    rows = rows.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    passing = F.array_join(F.filter(F.split("doc.text", "\n"), lambda x: ~failing(x)), "\n")
    judged = rows.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", passing.alias("clean_text")
    ).withColumn(
        "base_failed",
        (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
    )
    lost = F.length("doc.text") - F.length("clean_text")
    return judged.withColumn(
        "kept", ~F.col("base_failed") & (100 * lost <= MOST_LOST_PERCENT * F.length("doc.text"))
    ).withColumn("kept", F.coalesce("kept", F.lit(False)))


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """The documents kept, with their columns, and only the lines that pass."""
    columns = [F.col("clean_text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    # A filter would be moved below the measures and compute them twice.
    return measured(docs).select(F.inline(F.when(F.col("kept"), F.array(F.struct(*columns)))))
