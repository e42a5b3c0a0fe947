"""Language identification by compression.

Each language gets a small dictionary of labelled text. A text is compressed
once per language with that language's dictionary as raw content; the language
whose dictionary leaves the fewest bytes wins, and a narrow win is marked as
rejected. Texts are cut into blocks so that every part of a long text is
compressed next to the dictionary and counts alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.rows import whole_row

UNDETERMINED = "und"
RESULT = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageProfiles:
    """One raw-content dictionary per language, the most frequent language first."""

    dictionaries: tuple[tuple[str, bytes], ...]
    level: int = 6
    block: int = 4096
    piece: int = 128
    narrow: float = 0.02

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for _, content in self.dictionaries:
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=self.level)
            made.append(
                zstandard.ZstdCompressor(
                    level=self.level, dict_data=raw, write_content_size=False,
                    write_checksum=False, write_dict_id=False,
                )
            )
        return made

    def sizes(self, compressors: list[zstandard.ZstdCompressor], text: bytes) -> list[int]:
        """Compressed bytes of the whole text under each dictionary.

        Where the languages come within ``narrow`` of each other, the text is measured again
        in short pieces: in a repetitive text the dictionary counts for little beside the text
        itself. Spaces before each piece make sure that it is compressed, however short.
        """

        def measure(length: int, before: bytes) -> list[int]:
            blocks = [before + text[i : i + length] for i in range(0, len(text), length)]
            return [sum(len(c.compress(b)) for b in blocks) for c in compressors]

        found = measure(self.block, b"")
        best, *others = sorted(found)
        if others and others[0] - best < self.narrow * best:
            return measure(self.piece, b" " * 64)
        return found


def _dictionary(excerpts: list[str], size: int, each: int = 200) -> bytes:
    """The middles of many excerpts, so that no single text fills a dictionary."""
    content = b""
    for text in excerpts:
        raw = text.lower().encode()
        start = max(0, (len(raw) - each) // 2)
        content += raw[start : start + each] + b"\n"
        if len(content) >= size:
            break
    # zstandard refuses dictionaries under eight bytes
    return content[:size].ljust(8, b" ")


def train_profiles(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_per_language: int = 600,
    dictionary_bytes: int = 32_000,
    excerpt_chars: int = 2_000,
) -> LanguageProfiles:
    """Fit the dictionaries on at most ``sample_per_language`` texts of each language.

    The sample is the row of lowest id hash in each of that many hash slots, so it
    does not depend on row order. Rows without a language or without letters are
    left out. Wrong labels are common in crawled data: a first set of dictionaries
    judges the sample, and texts that it assigns elsewhere do not enter the second.
    """
    key = F.xxhash64(F.col(id_col).cast("string"))
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), key.alias("hash"), F.col(text_col).alias("text")
    )
    slots = labelled.groupBy("lang", F.pmod("hash", F.lit(sample_per_language)).alias("slot")).agg(
        F.min(F.struct("hash", "id")).alias("pick"), F.count("*").alias("n")
    )
    picked = slots.select("lang", F.col("pick.id").alias("id"), "n")
    middle = F.greatest(F.lit(1), ((F.length("text") - excerpt_chars) / 2).cast("int"))
    rows = (
        labelled.join(F.broadcast(picked), ["lang", "id"])
        .select("lang", "n", "id", F.substring("text", middle, F.lit(excerpt_chars)).alias("text"))
        .collect()
    )
    by_lang: dict[str, list[str]] = {}
    counts: dict[str, int] = {}
    for row in sorted(rows, key=lambda r: (str(r["id"]), r["text"])):
        by_lang.setdefault(row["lang"], []).append(row["text"])
        counts[row["lang"]] = counts.get(row["lang"], 0) + row["n"]
    order = sorted(by_lang, key=lambda lang: (-counts[lang], lang))
    first = LanguageProfiles(tuple((x, _dictionary(by_lang[x], dictionary_bytes)) for x in order))
    compressors = first.compressors()

    def agrees(lang: str, text: str) -> bool:
        # the last third: the dictionary holds the middle
        sizes = first.sizes(compressors, text[len(text) * 2 // 3 :].lower().encode())
        return order[sizes.index(min(sizes))] == lang

    kept = {x: [t for t in by_lang[x] if agrees(x, t)] or by_lang[x] for x in order}
    return LanguageProfiles(tuple((x, _dictionary(kept[x], dictionary_bytes)) for x in order))


def predict_language(text: Column, profiles: LanguageProfiles, min_margin: float = 0.005) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``rejected`` for each whole text.

    ``score`` is 0 when the two best languages compress alike and nears 1 as the
    winner's lead grows; ties go to the more frequent language. ``rejected`` marks
    ties, and texts whose lead is under ``min_margin`` of their compressed size. In
    labelled texts of 30 bytes or more, at most one in 250 of those assigned rightly
    falls under the default, and none from 500 bytes on. A null text, or one without a
    letter, is ``und`` with score 0 and rejected; so is every text when there was
    nothing to learn from.
    """
    names = [name for name, _ in profiles.dictionaries]

    def judge(compressors: list[zstandard.ZstdCompressor], value: str | None) -> tuple[str, float, bool]:
        if value is None or not names or not any(map(str.isalpha, value)):
            return UNDETERMINED, 0.0, True
        raw = value.lower().encode()
        sizes = profiles.sizes(compressors, raw)
        best = min(sizes)
        winner = sizes.index(best)
        lead = min([s for i, s in enumerate(sizes) if i != winner], default=2 * best) - best
        return names[winner], 1 - 0.5 ** (100 * lead / best), lead == 0 or lead < min_margin * best

    def judge_all(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = profiles.compressors()
        for texts in batches:
            yield pd.DataFrame([judge(compressors, t) for t in texts], columns=["lang_pred", "score", "rejected"])

    judge_all.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    # marked so that a filter on the result is not moved below it, which would compress every text twice
    return F.pandas_udf(judge_all, RESULT).asNondeterministic()(text)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether an id falls into one of ``folds`` parts by the CRC-32 of its decimal text."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def identify_languages(docs: DataFrame, folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """Learn from all but one fold of the documents and predict every one of them.

    Returns doc_id, held_out, lang_pred, score and rejected, one row per row of ``docs``.
    """
    held_out = in_fold(F.col("doc_id"), folds, held_out_fold)
    profiles = train_profiles(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), predict_language(F.col("text"), profiles).alias("_p")
    ).select("doc_id", "held_out", "_p.*")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is clear, with ``lang`` set to what was found.

    Rejected documents (no letters, or a win too narrow for the text's length) go;
    the columns stay those of ``docs``.
    """
    profiles = train_profiles(docs)
    judged = docs.select(whole_row(docs).alias("row"), predict_language(F.col("text"), profiles).alias("found"))
    return judged.where(~F.col("found.rejected")).select(
        *[F.col("found.lang_pred" if c == "lang" else f"row.`{c}`").alias(c) for c in docs.columns]
    )
