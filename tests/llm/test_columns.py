from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.corpus import ODD_TEXTS, collect_by_id, documents
from varve.llm.columns import lower_ascii


def test_lowercases_only_ascii_letters(spark):
    rng = random.Random(1)
    characters = (
        "AIZaz@[ \n\x00\x7f\x80ÉéİΣ\N{KELVIN SIGN}\N{DESERET CAPITAL LETTER LONG I}"
    )
    texts = [
        "".join(rng.choices(characters, k=length)) for length in [*range(60), 100_000]
    ]
    texts += [*ODD_TEXTS, "É\U0001f600" * 100_000 + "A" * 100_000]
    rows = collect_by_id(
        documents(spark, texts).withColumn("text", lower_ascii(F.col("text")))
    )
    expected = [text and text.encode().lower().decode() for text in texts]
    assert [rows[doc_id].text for doc_id in range(len(texts))] == expected
