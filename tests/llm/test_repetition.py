import random
from collections import Counter

from ledgerweave.llm.repetition import is_repetitive, measure_repetition
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    tokenize_words,
)


def reference_repetition_counts(text, ngram_sizes):
    words = tokenize_words(text)
    lines = (text or "").split("\n")
    duplicate_lines = [
        line
        for i, line in enumerate(lines)
        if tokenize_words(line) and line in lines[:i]
    ]
    counts = [len(words), len("".join(words)), sum(c in "#*$%&|<>" for c in text or "")]
    counts += [
        len(duplicate_lines),
        len("".join(tokenize_words(" ".join(duplicate_lines)))),
    ]
    for n in ngram_sizes:
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        frequencies, first_index = Counter(ngrams), {
            ngram: i for i, ngram in reversed([*enumerate(ngrams)])
        }
        repeated_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if frequencies[ngram] > 1
            for k in range(n)
        }
        later_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if first_index[ngram] < i
            for k in range(n)
        }
        counts += [len(repeated_positions), sum(len(words[i]) for i in later_positions)]
    return counts


def test_repetition_counts_match_brute_force(spark):
    rng, ngram_sizes = random.Random(1), (1, 3, 8)
    fragments = [
        "a ",
        "A ",
        "é#\n",
        "\n",
        " ",
        "over-sixteen-bytes-a ",
        "over-sixteen-bytes-b ",
    ]
    texts = [
        "".join(
            rng.choices(rng.sample(fragments, rng.randint(1, 4)), k=rng.randrange(90))
        )
        for _ in range(300)
    ]
    texts += EDGE_CASE_TEXTS + [
        prose(rng, 60_000) + "\n" + prose(random.Random(2), 30_000) * 2
    ]
    rows = collect_sorted(measure_repetition(make_documents(spark, texts), ngram_sizes))
    assert [list(row[2:]) for row in rows] == [
        reference_repetition_counts(text, ngram_sizes) for text in texts
    ]


def test_flags_repeated_phrases_and_lines_but_not_normal_prose(spark):
    rng = random.Random(3)
    phrase = prose(rng, 6)
    cases = {
        prose(rng, 200): False,
        f"{phrase} {prose(rng, 200)} {phrase}": False,
        " ".join(f"{phrase} {prose(rng, 3)}" for _ in range(9)): True,
        "\n".join(f"{prose(rng, 3)}\nread more about it" for _ in range(9)): True,
        None: False,
    }
    result_df = measure_repetition(make_documents(spark, cases)).withColumn(
        "bad", is_repetitive()
    )
    assert {row.text: row.bad for row in result_df.collect()} == cases
