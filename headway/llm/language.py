"""Identify the language of texts by how well they compress.

Each language gets a zstandard dictionary of raw sample text.  A text is
compressed with every dictionary, and the one that leaves the fewest bytes names
its language.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled texts sampled for each language, and characters taken from each.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 1000
#: Bytes of text compressed at a time: short enough for the dictionary to matter throughout.
CHUNK_BYTES = 8192
#: Below this share of saved bytes between the two best languages, a decision is rejected.
NARROW_MARGIN = 0.005
UNDETERMINED = "und"
LEVEL = 7

#: ASCII characters other than letters say nothing of a language.
_SIGNS = bytes(b for b in range(33, 128) if not chr(b).isalpha())


def learn_dictionaries(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Sample text of every language in ``labelled`` (doc_id, text, lang), as dictionary content.

    Of each language, ``texts`` rows are taken in the order of a hash of their ids,
    and ``chars`` characters from the middle of each.  Rows without text or language
    don't count.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    middle = F.greatest(F.lit(1), (F.length("text") - chars) / 2).cast("int")
    sampled = (labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
               .select("lang", "doc_id", F.substring("text", middle, F.lit(chars)).alias("sample"))
               .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= texts))
    rows = sampled.groupBy("lang").agg(F.array_join(F.array_sort(F.collect_list("sample")), "\n").alias("content"))
    return {r["lang"]: _letters(r["content"]) for r in rows.collect()}


def _letters(text: str) -> bytes:
    return text.lower().encode().translate(None, _SIGNS)


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(documents: DataFrame, dictionaries: dict[str, bytes], margin: float = NARROW_MARGIN) -> DataFrame:
    """Name the language of every whole text.

    Returns doc_id, lang_pred, score (the share of bytes that the best dictionary
    saves against the second best) and accepted (whether that share reaches
    ``margin``).  A text that is null or has no letters is ``und`` with score 0, as
    is every text when no language was learned.  Equal sizes go to the language
    that sorts first.  With a single language the score compares with no dictionary.
    """
    languages = sorted(dictionaries)

    def compressors() -> list[zstandard.ZstdCompressor]:
        made = []
        for lang in languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False))
        return made + [zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)] * (len(made) == 1)

    def identify(batches):
        tools = compressors()
        for batch in batches:
            named, scores = [], []
            for text, letters in zip(batch.column("text"), batch.column("letters"), strict=True):
                if not (letters.as_py() and tools):
                    named.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                raw = memoryview(_letters(text.as_py()))
                sizes = [sum(len(tool.compress(raw[i:i + CHUNK_BYTES])) for i in range(0, len(raw), CHUNK_BYTES))
                         for tool in tools]
                best = min(range(len(languages)), key=sizes.__getitem__)
                second = min(size for i, size in enumerate(sizes) if i != best)
                named.append(languages[best])
                scores.append(max(0.0, 1 - sizes[best] / second))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(named, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = documents.select("doc_id", "text", has_letters(F.col("text")).alias("letters"))
    doc_type = rows.schema["doc_id"].dataType.simpleString()
    named = rows.mapInArrow(identify, f"doc_id {doc_type}, lang_pred string, score double")
    return named.withColumn("accepted", (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= margin))
