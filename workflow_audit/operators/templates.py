"""Find pull request templates and merge proposal descriptions into them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflow_audit.functions.control import first_matching_case, let
from workflow_audit.functions.names import FILE_KEY, REPO_COL
from workflow_audit.functions.text import null_if_empty, strip
from workflow_audit.session import materialize

# Called once per task. Returns a function that maps prompts to model answers, with None for a missing answer.
ModelLoader = Callable[[], Callable[[list[str]], list[str | None]]]

TEMPLATE_FOLDER = ".github/"
TEMPLATE_PATH_PATTERN = r"\A\.github/(?i:pull_request_template\.md)\z"

PROMPT = (
    "Fill in the pull request template below for the change described after it. Answer with the filled template "
    "alone, as Markdown without a code fence. Keep every heading and checklist item. Copy every bullet of the "
    "description word for word. State only what the description says, and leave open what it does not answer, "
    "such as how the change was tested. Tick a box only if the description makes it true.\n\n"
    "<template>\n%s\n</template>\n\n<description>\n%s\n</description>\n"
)

# Heading keywords that identify the testing section, which is left unfilled, and the description section.
_TESTING_PATTERN = r"(?i)\b(test(s|ed|ing)?|tried|verif(y|ied|ication))\b"
_DESCRIPTION_PATTERN = (
    r"(?i)\b(description|describe|summary|overview|what|changes|motivation|purpose)\b"
)

_COMMENT_PATTERN = r"<!--.*?(?:-->|\z)"
_HEADING_PATTERN = r"^ {0,3}#{1,6}[ \t][^\r\n]*+"
# Tokenizes a template into headings with their trailing comments, code blocks, comments, and other lines.
_BLOCK_PATTERN = rf"(?ms){_HEADING_PATTERN}(?:\s*+{_COMMENT_PATTERN})*+|^```.*?(?:^```|\z)|{_COMMENT_PATTERN}|[^<\r\n]++|."
# Answer validation: the model must preserve template structure and description bullets, and not invent code or URLs.
_STRUCTURE_PATTERN = r"(?m)^[ \t]*(?:#{1,6}|[-*+] \[[ xX]\])[ \t]+(\S[^\r\n]*)"
_BULLET_PATTERN = r"(?m)^(- .*)"
_CODE_OR_URL_PATTERN = r"(`[^`\r\n]+`|https?://[^\s)>]+)"


def get_repo_templates(files: DataFrame) -> DataFrame:
    """Return each repository's template. If several file names match, pick the first in code point order."""
    path = F.col("file_path")
    # Prefix filters are pushed down to the Parquet reader, which can then skip most of a corpus sorted by path.
    has_prefix = path.startswith(f"{TEMPLATE_FOLDER}p") | path.startswith(
        f"{TEMPLATE_FOLDER}P"
    )
    candidates = (
        files.where(has_prefix & path.rlike(TEMPLATE_PATH_PATTERN))
        .select(*FILE_KEY, "content")
        .distinct()
    )
    return candidates.groupBy(REPO_COL).agg(
        F.min(path).alias("file_path"),
        F.min_by(null_if_empty("content"), path).alias("template"),
        F.count("*").alias("candidate_count"),
    )


def fill_pr_templates(
    proposals: DataFrame, load_model: ModelLoader | None = None
) -> DataFrame:
    """Merge each proposal's description into its repository's template, if there is one.

    If a language model is given, its answer is used when it preserves the template's headings and checklist, lists
    every change, and introduces no new code or links. Otherwise a rule-based fallback inserts the description under
    the matching heading without changing existing text. ``filled_by`` is model, rules or no_template.
    """
    body = F.col("body")
    template = F.col("template")
    answer = F.col("answer")
    if load_model is None:
        with_answers = proposals.withColumn("answer", F.lit(None).cast("string"))
    else:
        prompt = F.when(template.isNotNull(), F.format_string(PROMPT, template, body))
        # Materialize because the model is non-deterministic: recomputing a lost task could change the answer.
        with_answers = materialize(
            proposals.withColumn("answer", _make_llm_udf(load_model)(prompt))
        )

    filled_by = first_matching_case(
        no_template=template.isNull(), model=_is_valid_answer(answer, template, body)
    )
    fallback_body = let(
        split_at_description(template),
        lambda parts: F.concat(parts["before"], body, parts["after"]),
    )
    filled_body = F.when(F.col("filled_by") == "model", answer).otherwise(fallback_body)
    return (
        with_answers.withColumn("filled_by", filled_by.otherwise("rules"))
        .withColumn("filled_body", filled_body)
        .drop("answer")
    )


def split_at_description(template: Column) -> Column:
    """Split a template into ``before`` and ``after`` just below its description heading, or at the top if it has none."""

    def build_parts(before: Column, after: Column) -> Column:
        return F.struct(before.alias("before"), after.alias("after"))

    def is_description_heading(block: Column) -> Column:
        heading = F.regexp_extract(block, _HEADING_PATTERN, 0)
        return heading.rlike(_DESCRIPTION_PATTERN) & ~heading.rlike(_TESTING_PATTERN)

    def extract_prefix(blocks: Column) -> Column:
        return F.array_join(
            F.slice(
                blocks,
                1,
                F.array_position(
                    F.transform(blocks, is_description_heading), True
                ).cast("int"),
            ),
            "",
        )

    def split_after(prefix: Column) -> Column:
        below_heading = build_parts(
            F.concat(prefix, F.lit("\n\n")), F.substr(template, F.length(prefix) + 1)
        )
        above_template = build_parts(
            F.lit(""), F.coalesce(F.concat(F.lit("\n"), template), F.lit(""))
        )
        return F.when(prefix != "", below_heading).otherwise(above_template)

    return let(
        let(F.regexp_extract_all(template, F.lit(_BLOCK_PATTERN), 0), extract_prefix),
        split_after,
    )


def _make_llm_udf(load_model: ModelLoader) -> Callable[[Column], Column]:
    @F.pandas_udf("string")
    def generate_answers(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        generate = load_model()
        for prompts in batches:
            non_null_prompts = prompts.dropna()
            answers = (
                generate(non_null_prompts.tolist()) if len(non_null_prompts) else []
            )
            yield pd.Series(
                answers, index=non_null_prompts.index, dtype=object
            ).reindex(prompts.index)

    return generate_answers


def _is_valid_answer(answer: Column, template: Column, body: Column) -> Column:
    def extract_all(pattern: str, text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), 1)

    required = F.concat(
        extract_all(_STRUCTURE_PATTERN, template), extract_all(_BULLET_PATTERN, body)
    )
    hallucinated = F.array_except(
        extract_all(_CODE_OR_URL_PATTERN, answer),
        extract_all(_CODE_OR_URL_PATTERN, F.concat_ws("\n", template, body)),
    )
    return (
        answer.isNotNull()
        & ~answer.startswith("```")
        & F.forall(required, lambda text: answer.contains(strip(text)))
        & (F.size(hallucinated) == 0)
    )
