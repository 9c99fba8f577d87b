"""Answers from language models, with failover, so that no failure loses a question."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.functions.wording import QUESTION_FIRST_PROMPT, format_fallback_answer
from newsframe.lexicons import TRACKED_ENTITIES
from newsframe.questions.contexts import build_prompts, route_questions
from newsframe.vectors.search import Searcher

# The most tokens that a model is asked for.
MAX_OUTPUT_TOKENS = 512

_REPLY_SCHEMA = "struct<answer: string, answered_by: string, errors: array<string>>"
_ARROW_REPLY_TYPE = pa.struct(
    {"answer": pa.string(), "answered_by": pa.string(), "errors": pa.list_(pa.string())}
)


class Generator(NamedTuple):
    """A named model. `reply(prompt, max_tokens)` gives its text; None means "not configured".

    Each task has up to `calls_per_task` calls to it in flight.
    """

    name: str
    reply: Callable[[str, int], str] | None
    calls_per_task: int = 1


def generate_answers(
    prompts: DataFrame,
    generators: Sequence[Generator],
    max_tokens: int = MAX_OUTPUT_TOKENS,
) -> DataFrame:
    """Add `answer`, `answered_by` and `errors` to rows with a `prompt` and a `context`.

    Each prompt goes to the configured generators in order until one replies. `errors` lists the
    failures before that. If none replies, the answer quotes the context and is by `fallback`. Store
    the result before using it twice, since every action calls the models again.
    """
    configured = [generator for generator in generators if generator.reply is not None]

    @F.arrow_udf(_REPLY_SCHEMA)
    def replies(batch: pa.Array) -> pa.Array:
        outcomes = [{"prompt": prompt, "errors": []} for prompt in batch.to_pylist()]
        for generator in configured:
            unanswered = [outcome for outcome in outcomes if "answer" not in outcome]
            with ThreadPoolExecutor(generator.calls_per_task) as pool:
                apply = pool.map if generator.calls_per_task > 1 else map
                list(apply(partial(_try_generator, generator, max_tokens), unanswered))
        return pa.array(outcomes, _ARROW_REPLY_TYPE)

    reply = (
        replies.asNondeterministic()("prompt")
        if configured
        else F.lit(None).cast(_REPLY_SCHEMA)
    )
    return prompts.withColumn("reply", reply).select(
        *prompts.columns,
        F.coalesce("reply.answer", format_fallback_answer("context")).alias("answer"),
        F.coalesce("reply.answered_by", F.lit("fallback")).alias("answered_by"),
        F.coalesce("reply.errors", F.array()).alias("errors"),
    )


def ask(
    questions: DataFrame,
    trends: DataFrame,
    searcher: Searcher,
    generators: Sequence[Generator] = (),
    template: str = QUESTION_FIRST_PROMPT,
    entities: Sequence[str] = TRACKED_ENTITIES,
) -> DataFrame:
    """Answer (`question_id`, `question`, `asked_at`): route, fill the prompt and generate."""
    prompts = build_prompts(
        route_questions(questions, trends, searcher, entities), template
    )
    return generate_answers(prompts, generators).withColumn(
        "context_length", F.length("context")
    )


def dry_run_generator(name: str, tag: str, longest_prompt: int) -> Generator:
    """A generator that calls no model, to rehearse failover against a model's prompt limit.

    It fails on a prompt of over `longest_prompt` code points and else replies `<tag>:<length>`.
    """

    def reply(prompt: str, max_tokens: int) -> str:
        if len(prompt) > longest_prompt:
            raise ValueError(
                f"the prompt has {len(prompt)} code points, over {longest_prompt}"
            )
        return f"{tag}:{len(prompt)}"

    return Generator(name, reply)


def _try_generator(generator: Generator, max_tokens: int, outcome: dict) -> None:
    """Enter in `outcome` the generator's answer to its prompt, or else the error."""
    try:
        reply = generator.reply(outcome["prompt"], max_tokens)
        if not isinstance(reply, str):
            raise TypeError(f"the reply is {type(reply).__name__}, not text")
        # Encoding here makes text that cannot be stored a failure of this one call.
        outcome.update(answer=reply.encode(), answered_by=generator.name)
    except Exception as error:
        outcome["errors"].append(f"{generator.name}: {error!r}")
