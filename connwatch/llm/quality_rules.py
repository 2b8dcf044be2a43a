"""Line-first cleaning: judge every line, drop the bad ones, and reject documents that lose too much text.

A line is bad if no sentence ends in it, or if it is a row of menu entries, holds boilerplate, shouts, or is full of
symbols.  Boilerplate is removed without counting as lost text.  Repetition and length are judged over the whole
document.

Words are runs of characters other than ASCII white space.  Null and empty texts have no words and are rejected.
Every row is judged alone, so repeated rows get equal verdicts.
"""

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.llm.stored import map_batches
from connwatch.session import ship_package

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
SENTENCE_END = re.compile(r"""[.!?:;…。！？]["'”’»)\]]*(?:\s|$)""")
MENU_MARKS = re.compile(r"\s(?:[|»›·•>]|::)\s")
BOILERPLATE = re.compile(r"javascript|cookie|lorem ipsum|terms of (?:use|service)|privacy policy|all rights reserved|"
                         r"licensed under|sign up|log ?in\b|subscribe|read more|click here", re.IGNORECASE)
LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW = 10, 20, 5
LEAST_KEPT_SHARE = 0.5

REPORT = """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
            n_repeat_words bigint, base_failed boolean, kept boolean, kept_text string"""


def line_fault(line: str) -> str | None:
    """Why a line is bad, or None."""
    line = line.strip(SPACES)
    words = len(line.split())
    if not SENTENCE_END.search(line):
        return "no end of sentence"
    if len(MENU_MARKS.findall(line)) >= max(2, words // 8):
        return "menu"
    if words <= 30 and BOILERPLATE.search(line):
        return "boilerplate"
    if words >= 3 and line.count("!") * 2 >= words:
        return "shouting"
    if sum(map(line.count, SYMBOLS)) * 5 > words * 2:
        return "symbols"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that the text holds twice or more, the first included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + WINDOW - max(i, end)
            end = i + WINDOW
    return covered


def judge(text: str) -> tuple:
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    n_repeat = repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * n_repeat > MOST_REPEATED_PERCENT * len(words)
    faults = [line_fault(x) for x in lines]
    good = [x for x, fault in zip(lines, faults) if fault is None]
    own = sum(len(x) for x, fault in zip(lines, faults) if fault != "boilerplate")
    kept = not failed and own > 0 and sum(map(len, good)) >= LEAST_KEPT_SHARE * own
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), n_repeat, failed, kept, "\n".join(good) if kept else None)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Per document: measures of its text, the verdict, and the text without its bad lines (null if rejected)."""
    names = [x.split()[0] for x in REPORT.split(",")][1:]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts = list(zip(*(judge(t or "") for t in batch.column("text").to_pylist()))) or [[]] * len(names)
            types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, verdicts, types)],
                                             ["doc_id", *names])

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), rows, REPORT)


def clean_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns; their bad lines are taken out of ``text``.

    The new text is one function call beside the old, so nothing is joined or shuffled.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def kept_text(texts: pd.Series) -> pd.Series:
        return pd.Series([judge(t or "")[-1] for t in texts], dtype=object)

    # Called nondeterministic, so that the optimizer does not call it once more for the filter.
    text = kept_text.asNondeterministic()(F.col("text").cast("string"))
    rows = docs.select(F.struct("*").alias("row"), text.alias("kept")).where("kept is not null")
    return rows.select([F.col("kept" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns])
