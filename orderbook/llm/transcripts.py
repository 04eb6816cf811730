"""Parse raw chat transcripts into turns and render them in a canonical format.

A transcript consists of one or more ``(conv_id, page, text)`` rows, split at line boundaries.
Single-page transcripts are decoded without a shuffle.

Pages of a long transcript are decoded in parallel, and Viterbi decoding remains exact across them.
Each page is first summarised as a matrix of best scores between every pair of states. Only these
summaries (about 1 KB each) are grouped by conversation to resolve each page's entry and exit states.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    btrim,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    to_json,
)

from orderbook.llm.batches import ship_package, with_text_columns
from orderbook.llm.corpus import text_digest
from orderbook.llm.speaker_model import (
    CONTINUES,
    FEATURE_SIZES,
    OPENS,
    PARTS,
    PAUSES,
    UNOBSERVED,
    SpeakerModel,
    line_features,
    strip_speaker_marker,
)
from orderbook.operators.joins import apply_bloom_filter

ROLES = ("user", "assistant", "system")
# Decoding time is cubic in the number of roles. Exceeding this limit is treated as an error in the training data.
MAX_ROLES = 32
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
WHITE_SPACE = " \t\n\v\f\r"


def parse_transcripts(pages: DataFrame, model: SpeakerModel) -> DataFrame:
    """Return one row per turn: ``conv_id``, zero-based ``turn``, ``role``, ``text`` and ``rendered``.

    Pages are ordered by ``page``, nulls first, with ties broken by a hash of the text. Duplicate rows
    count once, and all rows with a null ``conv_id`` form one transcript. Pages with null text are
    skipped. Speaker markers and surrounding whitespace are stripped from each turn. Pages and turns
    may be of any length. Other columns are ignored. Blank transcripts and empty input yield no turns.
    """
    text = replace("text", lit("\r\n"), lit("\n")).alias("text")
    valid_pages = pages.select("conv_id", "page", text).dropna(subset="text")
    multi_page_ids = (
        pages.groupBy("conv_id").count().filter(col("count") > 1).select("conv_id")
    )
    # Bloom filter false positives send a few single pages down the multi-page path, which yields the same turns.
    single_page_turns = _parse_single_page_transcripts(
        apply_bloom_filter(valid_pages, "conv_id", multi_page_ids, "left_anti"), model
    )
    turns = single_page_turns.unionByName(
        _parse_multi_page_transcripts(
            apply_bloom_filter(valid_pages, "conv_id", multi_page_ids), model
        )
    )
    trimmed = turns.withColumn("text", btrim("text", lit(WHITE_SPACE)))
    return trimmed.withColumn("rendered", render_turn(col("role"), col("text")))


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn as ChatML, escaping delimiters in the text so it cannot inject another turn."""
    escaped = regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")
    return concat(lit(TURN_START), role, lit("\n"), escaped, lit(f"{TURN_END}\n"))


def train_speaker_model(
    examples: DataFrame, roles: Sequence[str] | None = None
) -> SpeakerModel:
    """Train a speaker model by counting transitions and features in annotated transcript segments.

    Each row has ``turns``, a list of ``role`` and raw ``text`` including the speaker marker, and a
    ``starts_transcript`` flag. ``roles`` defaults to ``ROLES`` plus any others found in ``examples``.
    Turns with null text or a null or unlisted role are skipped. With no examples, the model favours
    no state over another.
    """
    roles = roles or _collect_roles(examples)
    n_states = len(PARTS) * len(roles) + 1

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (row for batch in batches for row in batch.to_pylist())
        event_counts = Counter(
            event
            for segment in segments
            for event in _iter_training_events(roles=roles, **segment)
        )
        columns = (
            np.array(
                [(*event, count) for event, count in event_counts.items()], np.int64
            )
            .reshape(-1, 4)
            .T
        )
        yield pa.record_batch(list(columns), ["table", "value", "state", "count"])

    ship_package(examples.sparkSession)
    schema = "table long, value long, state long, count long"
    partial_counts = examples.select("turns", "starts_transcript").mapInArrow(
        count_events, schema
    )
    tables = [np.zeros((size, n_states)) for size in (n_states, *FEATURE_SIZES)]
    for table, value, state, total in (
        partial_counts.groupBy("table", "value", "state").sum("count").collect()
    ):
        tables[table][value, state] = total
    return SpeakerModel.from_counts(roles, tables[0], tables[1:])


def _collect_roles(examples: DataFrame) -> tuple[str, ...]:
    role_rows = (
        examples.select(explode("turns.role").alias("role"))
        .dropna()
        .distinct()
        .take(MAX_ROLES + 1)
    )
    if len(role_rows) > MAX_ROLES:
        raise ValueError(
            f"the examples name more than {MAX_ROLES} roles; give those to learn as roles"
        )
    return *ROLES, *sorted({row.role for row in role_rows} - set(ROLES))


def _iter_training_events(
    turns: list[dict] | None, starts_transcript: bool, roles: Sequence[str]
) -> Iterator[tuple[int, int, int]]:
    """Yield (table, value, state) events per line. Table 0 holds the previous state; the rest hold one feature each."""
    prev_state = len(PARTS) * len(roles) if starts_transcript else UNOBSERVED
    for turn in turns or ():
        if turn is None or turn["text"] is None or turn["role"] not in roles:
            prev_state = UNOBSERVED
            continue
        for line_index, line in enumerate(turn["text"].split("\n")):
            part = PAUSES if not line.strip() else CONTINUES if line_index else OPENS
            state = len(PARTS) * roles.index(turn["role"]) + part
            observations = enumerate([prev_state, *line_features(line)])
            yield from (
                (table, value, state)
                for table, value in observations
                if value != UNOBSERVED
            )
            prev_state = state


def _parse_single_page_transcripts(pages: DataFrame, model: SpeakerModel) -> DataFrame:
    """Parse turns from pages that each contain a complete transcript."""
    boundary_columns = {
        "entry": lit(model.start),
        "exit": lit(None).cast("long"),
        "turns_before": lit(0),
    }
    return pages.withColumns(boundary_columns).select("conv_id", _turn_fragments(model))


def _parse_multi_page_transcripts(pages: DataFrame, model: SpeakerModel) -> DataFrame:
    """Parse turns from transcripts with any number of pages."""
    page_key = sha2(to_json(struct("conv_id", "page", text_digest())), 256)
    keyed_pages = pages.withColumn("page_key", page_key).distinct()
    fragments = keyed_pages.join(
        _resolve_page_boundaries(keyed_pages, model), "page_key"
    ).select("conv_id", "place", _turn_fragments(model))
    turn_text = array_join(
        sort_array(collect_list(struct("place", "text")))["text"], "\n"
    )
    return fragments.groupBy("conv_id", "turn", "role").agg(turn_text.alias("text"))


def _resolve_page_boundaries(pages: DataFrame, model: SpeakerModel) -> DataFrame:
    """Compute each page's index (``place``), ``entry`` and ``exit`` states, and turn offset (``turns_before``)."""

    def summarise_pages(texts: pa.Array) -> tuple[list, list]:
        scores, turn_counts = [], []
        for text in texts.to_pylist():
            best_scores, paths = model.viterbi(text.split("\n"), range(model.start + 1))
            scores.append(best_scores.ravel())
            turn_counts.append(
                (paths % len(PARTS) == OPENS).sum(axis=2, dtype=np.int32).ravel()
            )
        return scores, turn_counts

    def resolve_boundaries(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(
            [("page", "ascending"), ("page_key", "ascending")],
            null_placement="at_start",
        )
        scores, turn_counts = (
            summaries[name]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, *model.transitions.shape)
            for name in ("scores", "openings")
        )
        states = _decode_boundary_states(scores)
        page_indices = np.arange(len(scores))
        n_turns = turn_counts[page_indices, states[:-1], states[1:]].astype(np.int64)
        boundary_columns = {
            "entry": states[:-1],
            "exit": states[1:],
            "turns_before": np.cumsum(n_turns) - n_turns,
        }
        return pa.table(
            {
                "page_key": summaries["page_key"],
                "place": page_indices,
                **boundary_columns,
            }
        )

    page_summaries = with_text_columns(
        pages, summarise_pages, "scores array<double>, openings array<int>"
    ).drop("text")
    schema = "page_key string, place long, entry long, exit long, turns_before long"
    return page_summaries.groupBy("conv_id").applyInArrow(resolve_boundaries, schema)


def _decode_boundary_states(scores: np.ndarray) -> np.ndarray:
    """Run Viterbi with one step per page, returning the initial state and each page's exit state."""
    start_state = scores.shape[1] - 1
    best_scores = scores[0, start_state]
    backpointers = []
    for page_scores in scores[1:]:
        candidate_scores = best_scores[:, None] + page_scores
        best_scores = candidate_scores.max(axis=0)
        backpointers.append(candidate_scores.argmax(axis=0))
    states = [best_scores.argmax()]
    for prev_states in reversed(backpointers):
        states.append(prev_states[states[-1]])
    return np.array([start_state, *reversed(states)])


def _turn_fragments(model: SpeakerModel) -> Column:
    """Explode a page into one row per turn fragment. A null ``exit`` selects the highest-scoring final state."""

    def decode_page(
        text: str, entry_state: int, exit_state: int | None, turns_before: int
    ) -> list[dict]:
        lines, turn = text.split("\n"), turns_before - 1
        (scores,), (paths,) = model.viterbi(lines, [entry_state])
        path = paths[scores.argmax() if exit_state is None else exit_state]
        lines_by_turn: dict[tuple[int, str], list[str]] = {}
        for line, state in zip(lines, path.tolist(), strict=True):
            role, part = divmod(state, len(PARTS))
            turn += part == OPENS
            if state != model.start:
                lines_by_turn.setdefault((turn, model.roles[role]), []).append(
                    strip_speaker_marker(line) if part == OPENS else line
                )
        return [
            {"turn": turn, "role": role, "text": "\n".join(turn_lines)}
            for (turn, role), turn_lines in lines_by_turn.items()
        ]

    @arrow_udf("array<struct<turn long, role string, text string>>")
    def decode_pages(
        texts: pa.Array,
        entry_states: pa.Array,
        exit_states: pa.Array,
        turns_before: pa.Array,
    ) -> pa.Array:
        return pa.array(
            map(
                decode_page,
                *(
                    column.to_pylist()
                    for column in (texts, entry_states, exit_states, turns_before)
                ),
            )
        )

    return inline(decode_pages("text", "entry", "exit", "turns_before"))
