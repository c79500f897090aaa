import base64
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from breachlake.llm.quality_rules import (
    QualityRules,
    compute_fertility_metrics,
    fit_language_bounds,
    with_quality_verdicts,
    drop_low_quality,
)
from breachlake.llm.queries import PIECE_VOCABULARY, fertility_vocabularies
from breachlake.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_prose,
    split_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic sentences, keyed by language and script.
PROSE_SAMPLES = {
    (
        "en",
        "latin",
    ): "The old bridge was closed for repairs last spring, so people from the village had to take the "
    "ferry whenever they wanted to reach the market.",
    (
        "de",
        "latin",
    ): "Die alte Brücke war im letzten Frühjahr gesperrt, deshalb mussten die Leute aus dem Dorf mit der "
    "Fähre fahren, wenn sie zum Markt wollten.",
    (
        "fr",
        "latin",
    ): "Le vieux pont était fermé pour travaux au printemps dernier, et les gens du village devaient "
    "prendre le bac pour se rendre au marché.",
    (
        "pl",
        "latin",
    ): "Stary most był zamknięty zeszłej wiosny, więc ludzie ze wsi musieli płynąć promem za każdym "
    "razem, gdy chcieli dostać się na targ w mieście.",
    (
        "ru",
        "cyrillic",
    ): "Прошлой весной старый мост закрыли на ремонт, поэтому жителям деревни приходилось плыть на "
    "пароме каждый раз, когда они хотели попасть на рынок в городе.",
    (
        "el",
        "greek",
    ): "Η παλιά γέφυρα έκλεισε για επισκευές την περασμένη άνοιξη, και οι κάτοικοι του χωριού έπρεπε να "
    "παίρνουν το πλοίο για να πάνε στην αγορά.",
    (
        "ar",
        "arabic",
    ): "أغلق الجسر القديم في الربيع الماضي من أجل الإصلاح، ولذلك كان على أهل القرية أن يركبوا "
    "القارب كلما أرادوا الذهاب إلى السوق في المدينة.",
    (
        "hi",
        "brahmic",
    ): "पिछले वसंत में पुराना पुल मरम्मत के लिए बंद था, इसलिए गाँव के लोगों को बाज़ार जाने के लिए "
    "हर बार नाव लेनी पड़ती थी।",
    (
        "en",
        "cjk",
    ): "去年 春天 那座 老桥 因为 维修 而 关闭 了， 所以 村里 的 人 每次 想 去 市场 都 只能 坐 渡船 过河。",
    (
        None,
        "hangul",
    ): "지난 봄에 오래된 다리가 수리 때문에 문을 닫아서 마을 사람들은 강 건너 시장에 가고 싶을 때마다 작은 배를 타고 가야 했다.",
}
ENGLISH_SAMPLE = PROSE_SAMPLES["en", "latin"]

# Synthetic, deliberately corrupted texts, each paired with an expected rejection reason.
LOW_QUALITY_CASES = [
    (" ".join(f"{word}#$%" for word in ENGLISH_SAMPLE.split()), "short_tokens"),
    (
        " ".join(
            base64.b64encode(random.Random(n).randbytes(12)).decode() for n in range(40)
        ),
        "short_tokens",
    ),
    (" ".join(f"{word} 🦩🪁" for word in ENGLISH_SAMPLE.split()), "byte_fallback"),
    (
        " ".join(random.Random(0).choices(["buy", "cheap", "now", "here"], k=200)),
        "low_entropy",
    ),
    (f"{ENGLISH_SAMPLE} {ENGLISH_SAMPLE}", "repeated_words"),
    (ENGLISH_SAMPLE[:40], "few_words"),
]


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_structure_counts_match_brute_force(spark):
    repetitive_texts = [
        "a " * 8,
        "a " * 9,
        "a\n \n \na\na\r\n\n",
        generate_prose(1, 9) + generate_prose(2, 42) + generate_prose(1, 9),
        generate_prose(3, 300) * 2,
    ]
    rows = [*make_edge_case_rows(), *enumerate(repetitive_texts)]
    docs = documents(spark, rows).withColumns(
        {"n_words": lit("x"), "kept": lit(1), "script": lit(2)}
    )
    actual = (
        with_quality_verdicts(docs, fertility_vocabularies())
        .select("doc_id", *COUNT_COLUMNS, "kept")
        .collect()
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        (id, *brute_force(text)) for id, text in rows
    )
    assert not any(row.kept for row in actual if row.base_failed)


def test_fertility_metrics_match_brute_force():
    token_ids = reference_token_ids(PIECE_VOCABULARY, "a 🦩, a b 🦩")
    entropy = sum(
        count / len(token_ids) * math.log2(len(token_ids) / count)
        for count in Counter(token_ids).values()
    )
    actual = compute_fertility_metrics(
        pa.array(["a 🦩, a b 🦩", None]), [vocabulary_path(PIECE_VOCABULARY)]
    )
    expected = [
        5 / len(token_ids),
        8 / len(token_ids),
        entropy / math.log2(len(token_ids)),
    ]
    assert [metric[0] for metric in actual.values()] == pytest.approx(expected)
    assert [metric[1] for metric in actual.values()] == [0, 0, 0]


def test_keeps_prose_in_every_script(spark):
    docs = documents(
        spark,
        [(0, text, lang) for (lang, _), text in PROSE_SAMPLES.items()],
        ", lang string",
    )
    actual = with_quality_verdicts(docs, fertility_vocabularies()).collect()
    assert {(row.lang, row.script): row.reasons for row in actual} == dict.fromkeys(
        PROSE_SAMPLES, []
    )


def test_rejects_low_quality_text_with_expected_reason(spark):
    rows = [
        (id, text, "en")
        for id, text in enumerate(
            [*(text for text, _ in LOW_QUALITY_CASES), ENGLISH_SAMPLE]
        )
    ]
    docs = documents(spark, rows, ", lang string").withColumns(
        {"row": lit(1), "kept": lit(2)}
    )
    actual = (
        with_quality_verdicts(docs, fertility_vocabularies())
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (reason, row.reasons)
        for row, (_, reason) in zip(actual, LOW_QUALITY_CASES)
        if reason not in row.reasons
    ] == []
    assert drop_low_quality(docs, fertility_vocabularies()).collect() == [
        (*rows[-1], 1, 2)
    ]


def test_fitted_bounds_match_quantiles_and_keep_held_out_prose(spark):
    texts = [generate_prose(seed, 150) for seed in range(400)]
    vocabularies = fertility_vocabularies()
    ignored_rows = [
        (0, None, "xx"),
        (0, "", "xx"),
        (0, ENGLISH_SAMPLE, "en"),
        (0, ENGLISH_SAMPLE, None),
        *[(0, ENGLISH_SAMPLE, "yy")] * 20,
    ]
    reference_docs = documents(
        spark,
        [*((0, text, "xx") for text in texts[:300]), *ignored_rows],
        ", lang string",
    )
    bounds = fit_language_bounds(
        reference_docs, vocabularies, ["xx", "en"], tail=0.01, min_documents=10
    )
    token_sizes, fallback_rates, entropies = compute_fertility_metrics(
        pa.array(texts[:300]), vocabularies
    ).values()
    expected = (
        *np.quantile(token_sizes, [0.01, 0.99]),
        np.quantile(fallback_rates, 0.99),
        np.quantile(entropies, 0.01),
    )
    assert bounds == {("latin", "xx"): pytest.approx(expected, abs=0.002)}
    held_out_docs = documents(
        spark,
        [(0, text, "xx") for text in (*texts[300:], ENGLISH_SAMPLE)],
        ", lang string",
    )
    retained_rows = drop_low_quality(
        held_out_docs, vocabularies, QualityRules(language_bands=bounds)
    ).collect()
    assert len(retained_rows) >= 90 and ENGLISH_SAMPLE not in {
        row.text for row in retained_rows
    }


def test_empty_input(spark):
    assert (
        fit_language_bounds(
            documents(spark, [], ", lang string"), fertility_vocabularies(), ["en"]
        )
        == {}
    )
    assert (
        with_quality_verdicts(documents(spark, []), fertility_vocabularies()).collect()
        == []
    )
