"""Tests for inserting a description into a pull request template. Templates and model responses are synthetic."""

import pytest

from tests.support.compare import collect_dicts, collect_sorted_tuples
from workflow_audit.operators.templates import fill_pr_templates
from workflow_audit.plans import changes

BODY = "Why.\n\n- Updated `a/b` from `v1` to `v2` in `$1\\.yml`\n"
TEMPLATE = (
    "## Summary\n<!-- be brief -->\n\n## How was it tested?\n\n- [ ] I added tests\n"
)


def run_template_fill(
    spark, templates: list[str | None], load_model=None
) -> list[tuple]:
    rows = [(i, BODY, template) for i, template in enumerate(templates)]
    filled_df = fill_pr_templates(
        spark.createDataFrame(rows, "number INT, body STRING, template STRING"),
        load_model,
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            filled_df, "number", "filled_by", "filled_body"
        )
    ]


def test_rules_insert_description_without_adding_claims_or_checking_boxes(spark):
    hidden_headings_template = "<!--\n# Summary\n-->\n```\n# what\n```\nThanks!"
    expected_body = f"## Summary\n<!-- be brief -->\n\n{BODY}\n\n"
    expected_body += "## How was it tested?\n\n- [ ] I added tests\n"

    assert run_template_fill(
        spark, [TEMPLATE, hidden_headings_template, "# Changes", None]
    ) == [
        ("rules", expected_body),
        ("rules", f"{BODY}\n{hidden_headings_template}"),
        ("rules", f"# Changes\n\n{BODY}"),
        ("no_template", BODY),
    ]


FAITHFUL_RESPONSE = f"## Summary\n{BODY}\n## How was it tested?\n- [ ] I added tests\n"


@pytest.mark.parametrize(
    ("answer", "filled_by"),
    [
        (FAITHFUL_RESPONSE, "model"),
        (FAITHFUL_RESPONSE.replace("## How was it tested?", ""), "rules"),
        (FAITHFUL_RESPONSE.replace("`v2`", "v3"), "rules"),
        (FAITHFUL_RESPONSE + "Also fixes `main.py`.", "rules"),
        (FAITHFUL_RESPONSE + "See https://made.up/link", "rules"),
        (f"```markdown\n{FAITHFUL_RESPONSE}```", "rules"),
        (None, "rules"),
    ],
)
def test_model_response_is_used_only_if_it_preserves_template_and_adds_no_facts(
    spark, answer, filled_by
):
    required_prompt_parts = TEMPLATE, BODY

    def load_model():
        return lambda prompts: [
            answer if all(text in prompt for text in required_prompt_parts) else None
            for prompt in prompts
        ]

    [rule_based_result] = run_template_fill(spark, [TEMPLATE])
    expected = ("model", answer) if filled_by == "model" else rule_based_result
    assert run_template_fill(spark, [None, TEMPLATE], load_model) == [
        ("no_template", BODY),
        expected,
    ]


def test_removing_description_restores_template(run_query):
    filled_rows = collect_dicts(run_query(changes.template_filled_bodies))

    assert {row["filled_by"] for row in filled_rows} == {"rules", "no_template"}
    for row in filled_rows:
        assert row["filled_body"].count(row["body"]) == 1
        remaining_text = row["filled_body"].replace(row["body"], "")
        assert remaining_text.split() == (row["template"] or "").split()
