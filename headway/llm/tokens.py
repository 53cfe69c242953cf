"""Token counts of whole texts under a given vocabulary."""

from __future__ import annotations

from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.encoding import PieceEncoder, spans


def token_counts(documents: DataFrame, vocabulary_file: str, limit: int = 512) -> DataFrame:
    """Count each text's tokens as the ``tokenizers`` library gives them.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit``
    tokens), one row per input row.  A null text counts as empty, with no tokens;
    an empty table gives an empty result.  Special strings inside a text count as
    the vocabulary's single token for them.  Only lengths leave the workers.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(PieceEncoder(Path(vocabulary_file).read_text(), len))

    def count(batches):
        counts = encoder.value
        for batch in batches:
            owners, n_tokens = [], [0] * batch.num_rows
            texts = batch.column("text").to_pylist()

            def parts():
                for row, text in enumerate(texts):
                    for part in spans(text or ""):
                        owners.append(row)
                        yield part

            sums = (np.add.reduceat(found.values, found.offsets[:-1]).tolist() for found in counts.values(parts()))
            for n, total in enumerate(chain.from_iterable(sums)):
                n_tokens[owners[n]] += total
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                            "text")
    doc_type = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {doc_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
