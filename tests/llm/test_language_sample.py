"""The training sample of the language network on a table with a rare language and many copies of one text."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidewater.llm import language


def test_rare_languages_and_copied_texts_leave_no_language_out(spark):
    rng = random.Random(8)

    def texts(letters: str, n: int) -> list[str]:
        return [" ".join("".join(rng.choices(letters, k=5)) for _ in range(30)) for _ in range(n)]

    # Made-up languages, told apart by their letters.
    letters = {"aa": "abcdef", "bb": "ghijkl", "cc": "mnopqr"}
    rows = [(text, lang) for lang, n in (("aa", 1500), ("bb", 1500), ("cc", 4)) for text in texts(letters[lang], n)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    copied = docs.orderBy(F.xxhash64("text")).limit(1).crossJoin(spark.range(400)).drop("id")
    net = language.train(docs.union(copied), most=300)
    assert net.languages == ["aa", "bb", "cc"]
    new = spark.createDataFrame([(text, lang) for lang in letters for text in texts(letters[lang], 5)], "text string, lang string")
    found = language.identify_languages(new, net, [F.col("lang")])
    assert found.where("lang != lang_pred").count() == 0
