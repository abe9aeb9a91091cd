"""Tests for the clause grammar and supervised toxicity model. All insults and threats here are synthetic test data."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    edge_case_rows,
    random_prose,
    run_sql,
)
from workflow_audit.llm import queries
from workflow_audit.llm.clause_grammar import (
    CASCADE,
    CLAUSE_BOUNDARIES,
    INPUT_SYMBOLS,
    ClauseGrammar,
    Symbol,
)
from workflow_audit.llm.clause_marks import PUNCTUATION_TO_SYMBOL
from workflow_audit.llm.toxic_words import SEED_WORDS
from workflow_audit.llm.toxicity import fit_toxicity_model, score_toxicity

LABEL_SCHEMA = "doc_id LONG, toxic INT"
GRAMMAR = ClauseGrammar()
SENTENCES = [
    ("What an idiot.", 1),
    ("YOU are an idiot", 2),
    ("You’re a total idiot!", 3),
    ("You are not an idiot.", 0.2),
    ("You are not\nan idiot.", 0.2),
    ("You are not not an idiot.", 1),
    ("No, you idiot.", 2),
    ("He said you are an idiot.", 0.5),
    ('He said "You are an idiot."', 0.5),
    ('He said "Go away. You are an idiot."', 0.5),
    ('The sign read "Closed." You are an idiot.', 2),
    ("„Zu.“ You are an idiot.", 2),
    ("« Non. You are an idiot. »", 0.5),
    ('A 12" record, you idiot.', 2),
    ('It says "and never ends\nYou idiot.', 2),
    ("The word “idiot” is rude.", 0.25),
    ("She said no. You idiot.", 2),
    ("I will kill you.", 3),
    ("I will kill\nyou.", 3),
    ("I told you I will kill you.", 3),
    ("I will kill him.", 3),
    ("We should kill all of them.", 3),
    ("I am going to murder her family.", 3),
    ("I will never kill you.", 0.3),
    ("You should die.", 1),
    ("I will kill the process for you.", 0),
    ("Frost can kill them.", 0),
    ("Thank you.\nIdiot-proof? Idiomatic!", 1),
]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_toxicity_model(
        create_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    return fit_toxicity_model(
        *(
            queries.read_table(spark, sample_dir, name)
            for name in ("documents", "labels")
        )
    )


def generate_labelled_rows(seed: int, n_rows: int) -> list[tuple]:
    """Generate rows where every fifth text has variants of a made-up insult and all use a seed word harmlessly."""
    rng, rows = random.Random(seed), []
    for doc_id in range(n_rows):
        # The syllables must not produce the negator "no", which would correctly negate a following insult.
        words = random_prose(rng, 100, "ba ko mi su te ra vi lu pe é".split()).split(
            " "
        )
        for word in ["dumb"] * 3 + [
            f"zorx{rng.choice('abcdefgh')}{'abc'[seed]}"
            for _ in range(3 * (doc_id % 5 == 0))
        ]:
            words.insert(rng.randrange(len(words)), word)
        rows.append((doc_id, " ".join(words)))
    return rows


def fit_test_model(spark, toxic_texts: list[str], **options):
    """Fit a model on the given toxic texts and 400 clean texts, 16 of which contain the word "gnat"."""
    texts = [
        *toxic_texts,
        *(
            filler_text(seed) + " A gnat." * (seed % 25 == 0)
            for seed in range(1000, 1400)
        ),
    ]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    return fit_toxicity_model(
        create_documents_df(spark, enumerate(texts)),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        **options,
    )


def filler_text(seed: int, n_words: int = 40) -> str:
    return random_prose(
        random.Random(seed), n_words, "ba ko mi su te ra vi lu pe é".split()
    )


def reference_weights(input_symbols: list[Symbol]) -> list[float]:
    """Compute the match weight of each symbol by applying the transducers sequentially."""
    symbols = list(input_symbols)
    weights = [1.0] * len(input_symbols)
    for transducer in CASCADE:
        state = transducer.start
        for i, symbol in enumerate(symbols):
            state, symbols[i], weight = transducer.arc(state, symbol)
            weights[i] *= weight
    return [
        weight * (symbol is Symbol.MATCH) for symbol, weight in zip(symbols, weights)
    ]


def reference_score(text: str | None, model) -> float:
    def normalize_quote(match: re.Match) -> str:
        before = match.string[match.start() - 1]
        after = match.string[match.end()]
        boundary_before = before.isspace() or before in "(["
        boundary_after = after.isspace() or after in ")].,;:!?"
        return (
            "\x02"
            if (
                match[0] in "“„«"
                if boundary_before == boundary_after
                else boundary_before
            )
            else "\x03"
        )

    def lookup_cue_index(word: str) -> int:
        stems = [f"{word[:length]}*" for length in range(3, min(len(word), 8) + 1)]
        return min(cue_to_index.get(cue, len(cue_to_index)) for cue in [word, *stems])

    cue_to_index = {
        cue: index for index, cue in enumerate(model.lexicon.cues.to_pylist())
    }
    normalized = re.sub(
        '["“„«”»]',
        normalize_quote,
        regex.sub(r"\n(?=[ \t]*\p{Ll})", " ", text or "") + "\n",
    )
    tokens = regex.findall(
        r"[\pL\pM]+(?:'[\pL\pM]+)*|[\x02\x03,:.!?;\n]",
        normalized.replace("’", "'").lower(),
    )
    cue_indices = list(map(lookup_cue_index, tokens))
    symbols = [Symbol(model.lexicon.symbols[index]) for index in cue_indices]
    total_weight, attenuated_weight, confidence, clause_weights = 0.0, 0.0, 0.0, []
    for index, symbol, weight in zip(cue_indices, symbols, reference_weights(symbols)):
        clause_weights.append(weight)
        if symbol in (Symbol.INSULT, Symbol.HARM, Symbol.PERISH):
            confidence = max(confidence, model.lexicon.trust[index])
        if symbol in CLAUSE_BOUNDARIES:
            total_weight += confidence * sum(
                weight for weight in clause_weights if weight >= 1
            )
            attenuated_weight += confidence * sum(
                weight for weight in clause_weights if weight < 1
            )
            confidence, clause_weights = 0.0, []
    log_odds = model.odds @ [
        1,
        math.log1p(total_weight),
        math.log1p(100 * total_weight / max(len(tokens), 20)),
    ] + math.log1p(attenuated_weight)
    return 1 - (1 - model.unexplained) / (1 + math.exp(log_odds))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(INPUT_SYMBOLS), max_size=12))
def test_composed_transition_table_matches_sequential_transducers(symbols):
    actual = GRAMMAR.match_weights(np.array([*symbols, Symbol.BREAK] * 2))
    assert actual.tolist() == pytest.approx([*reference_weights(symbols), 0] * 2)


@pytest.mark.parametrize(("text", "weight"), SENTENCES)
def test_clause_context_adjusts_word_weights(untrained, trained, text, weight):
    _, features, attenuated_weights = untrained.measure(pa.array(['"You', text, "you"]))
    assert np.expm1(features[:, 1]) + attenuated_weights == pytest.approx(
        [0, weight, 0]
    )
    for model in (untrained, trained):
        assert (model.score(pa.array([text])).field("score")[0].as_py() >= 0.7) == (
            weight >= 1
        )


def test_scores_match_reference(spark, sample_dir, trained):
    rng = random.Random(8)
    sentences = [text for text, _ in SENTENCES]
    texts = [
        rng.choice([" ", "\n", ' "', '" ']).join(rng.sample(sentences, 3))
        for _ in range(300)
    ]
    texts += [
        text
        for _, text in edge_case_rows()
        + run_sql("SELECT doc_id, text FROM documents", sample_dir, "documents")
    ]
    actual = sorted(
        score_toxicity(create_documents_df(spark, enumerate(texts)), trained).collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        [reference_score(text, trained) for text in texts]
    )


def test_training_learns_new_stems_and_overrides_seed_word(spark):
    rows = generate_labelled_rows(1, 300)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    labels += [(0, 0), (1, None), (None, 1), (999, 1), (9000, 0)]
    docs_df = create_documents_df(spark, rows + rows[:1] * 30 + edge_case_rows())
    model = fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    scored_df = score_toxicity(
        create_documents_df(spark, generate_labelled_rows(2, 200)), model
    )
    assert to_multiset(scored_df.where("score >= 0.7"), "doc_id") == to_multiset(
        zip(range(0, 200, 5))
    )


def test_broadcast_cue_limit_does_not_change_scores(spark):
    insults = ["zorxa", "zorxb", "zorxc", "gnarf", "gnarf", "quöb", "wyx"]
    toxic_texts = [f"{filler_text(n)} You {insults[n % 7]}." for n in range(56)]
    rows = [
        *enumerate(f"You {insult}." for insult in [*insults, "zorxz", "quöbs"]),
        *edge_case_rows(),
    ]
    docs_df = create_documents_df(
        spark,
        [*rows, *[(None, "Not a wyx, but a “gnarf”. Total quöb zorxa idiot!")] * 2],
    )
    baseline_df = score_toxicity(docs_df, fit_test_model(spark, toxic_texts))
    assert to_multiset(baseline_df.where("score >= 0.7"), "doc_id") == to_multiset(
        zip([*range(8), None, None])
    )
    for max_cues in (0, 1):
        model = fit_test_model(spark, toxic_texts, max_cues=max_cues)
        assert (
            len(model.lexicon.cues)
            == len(PUNCTUATION_TO_SYMBOL | SEED_WORDS) + max_cues
        )
        assert to_multiset(score_toxicity(docs_df, model)) == to_multiset(baseline_df)
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_training_counts_every_cue_in_a_text_but_near_duplicate_texts_only_once(spark):
    cooccurring_insults = {
        "wyx": "gnarf gnarf gnarf gnarf",
        "quöb": "gnarf dwez hyff jolx",
    }
    toxic_texts = [
        f"{filler_text(n + len(common_insults) * 100)} You {common_insults} {rare_insult if n < 10 else ''}."
        for rare_insult, common_insults in cooccurring_insults.items()
        for n in range(20)
    ]
    toxic_texts += [
        f"{filler_text(77, 60)} Chess, you gnarf. {filler_text(n, 15)}"
        for n in range(30)
    ]
    toxic_texts += [f"{filler_text(78)} Chess, you gnarf."]
    # The stem these words share with "gnarf" outranks the insult "gnaw", but must not flag the harmless "gnat".
    toxic_texts += [f"{filler_text(n)} A gnat, you gnarf." for n in (79, 80)]
    toxic_texts += [f"{filler_text(n)} You gnaw." for n in range(81, 89)]
    docs_df = create_documents_df(
        spark,
        enumerate(
            f"You {word}." for word in ["wyx", "quöb", "gnarf", "gnaw", "chess", "gnat"]
        ),
    )
    scored_df = score_toxicity(docs_df, fit_test_model(spark, toxic_texts))
    assert to_multiset(scored_df, "doc_id", "n_clauses") == to_multiset(
        enumerate([1, 1, 1, 1, 0, 0])
    )


def test_edge_case_rows_get_base_score(spark, untrained):
    scored_df = score_toxicity(
        create_documents_df(spark, edge_case_rows()), untrained
    ).where("score BETWEEN 0 AND 0.1 AND n_clauses = 0")
    assert to_multiset(scored_df, "doc_id") == to_multiset(
        row[:1] for row in edge_case_rows()
    )
    assert score_toxicity(create_documents_df(spark, []), untrained).isEmpty()


def test_query_agrees_with_held_out_labels(spark, sample_dir):
    labelled_df = queries.toxicity_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    flag_rates = dict(
        labelled_df.where("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.02
