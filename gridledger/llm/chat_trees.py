"""Pack conversations into prefix trees to deduplicate shared leading turns for training.

Sorting conversations by their turns puts them in depth-first order of the prefix tree. A single
streaming pass then appends the suffix each conversation does not share with the previous one. Each
token keeps its position id from the original conversation, and attends to earlier tokens in its
turn and to the few intervals containing its ancestors. Model outputs are therefore the same as if
each conversation were processed separately.

When a tree is full, a new one starts and repeats the shared prefix. This keeps rows and tasks
bounded even with a very common first turn or a heavily duplicated conversation.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridledger.llm.arrays import list_array
from gridledger.llm.byte_bpe import ByteBpe
from gridledger.llm.chat_template import parse_conversation, render_turn, unescape
from gridledger.llm.tables import map_batches, share, text_column

MAX_TREE_TOKENS = 16_384
LOSS_ROLES = ("assistant",)

_MAX_TREE_CONVERSATIONS = 4096
_ROW_BATCH_SIZE = 64
_TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, shared_by: int, attends: array<array<int>>>>,
    conversations array<struct<conv_id: long, node: int>>
"""
_CONVERSATION_SCHEMA = """
    conv_id long, formatted string, turns array<struct<role: string, text: string>>,
    loss_text string
"""

_Turn = tuple[str, str]
_Tokens = tuple[np.ndarray, np.ndarray]
_Conversation = tuple[int | None, list[_Turn], list[_Tokens]]


@dataclass
class _TreeBuilder:
    """Incremental prefix tree builder. ``path`` holds the latest conversation's turns and nodes."""

    token_ids: list[np.ndarray] = field(default_factory=list)
    position_ids: list[np.ndarray] = field(default_factory=list)
    loss_mask: list[np.ndarray] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    path: list[tuple[_Turn, int]] = field(default_factory=list)

    @property
    def size(self) -> int:
        return self.nodes[-1]["end"] if self.nodes else 0

    def shared_turns(self, turns: Sequence[_Turn]) -> int:
        """Return the length of the common prefix of ``turns`` and the current path."""
        return sum(
            takewhile(
                bool,
                (turn == path_turn for turn, (path_turn, _) in zip(turns, self.path)),
            )
        )

    def add(
        self,
        conv_id: int,
        turns: Sequence[_Turn],
        tokens: list[_Tokens],
        prefix_length: int,
    ) -> None:
        """Add a conversation, branching from the current path after ``prefix_length`` turns."""
        del self.path[prefix_length:]
        for turn, (ids, mask) in zip(turns[prefix_length:], tokens[prefix_length:]):
            intervals = (
                _get_context_intervals(self.nodes[self.path[-1][1]])
                if self.path
                else []
            )
            context_length = sum(end - start for start, end in intervals)
            self.path.append((turn, len(self.nodes)))
            self.token_ids.append(ids)
            self.position_ids.append(
                np.arange(context_length, context_length + len(ids), dtype=np.int32)
            )
            self.loss_mask.append(mask)
            span = {"start": self.size, "end": self.size + len(ids)}
            self.nodes.append(span | {"shared_by": 0, "attends": intervals})
        for _, node_index in self.path:
            self.nodes[node_index]["shared_by"] += 1
        self.conversations.append({"conv_id": conv_id, "node": self.path[-1][1]})

    def as_row(self) -> dict:
        token_fields = ("token_ids", "position_ids", "loss_mask")
        token_arrays = {
            name: np.concatenate(getattr(self, name)) for name in token_fields
        }
        return token_arrays | {"nodes": self.nodes, "conversations": self.conversations}


def build_trees(
    turns_df: DataFrame,
    tokenizer: ByteBpe,
    max_tree_tokens: int = MAX_TREE_TOKENS,
    loss_roles: Sequence[str] = LOSS_ROLES,
) -> DataFrame:
    """Build one row per prefix tree from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each tree has ``token_ids`` in depth-first order, their ``position_ids``, and a ``loss_mask``
    selecting the text of ``loss_roles``. Each entry in ``nodes`` describes a turn: its token range
    (``start``, ``end``), the ancestor intervals it attends to (``attends``), and the number of
    conversations containing it (``shared_by``), for loss weighting. ``conversations`` maps each
    conversation to its last node.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one
    conversation. Each conversation is one training example and must fit in task memory. It is
    never truncated or split: one longer than ``max_tree_tokens`` gets its own tree.
    """
    shared_tokenizer = share(turns_df.sparkSession, tokenizer)
    schema = StructType.fromDDL(_TREE_SCHEMA)

    def build_tree_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = _pack_conversations(
            _tokenize_conversations(_rows(batches), shared_tokenizer.value, loss_roles),
            max_tree_tokens,
        )
        return _to_record_batches((tree.as_row() for tree in trees), schema)

    return map_batches(
        _sort_conversations_depth_first(turns_df), build_tree_batches, schema
    )


def read_conversations(trees_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Reconstruct each conversation by decoding the tokens that its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text the model sees, the ``turns`` parsed from it, and
    the unescaped ``loss_text`` selected by the loss mask.
    """
    shared_tokenizer = share(trees_df.sparkSession, tokenizer)
    schema = StructType.fromDDL(_CONVERSATION_SCHEMA)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = (tree for batch in batches for tree in batch.to_struct_array())
        return _to_record_batches(
            (
                row
                for tree in trees
                for row in _decode_tree(tree, shared_tokenizer.value)
            ),
            schema,
        )

    input_df = trees_df.select("token_ids", "loss_mask", "nodes", "conversations")
    return map_batches(input_df, decode_batches, schema)


def _sort_conversations_depth_first(turns_df: DataFrame) -> DataFrame:
    """Group turns into conversations and sort them by their turn hashes.

    Including ``conv_id`` in the partition key avoids skew from duplicate conversations.
    """
    role = coalesce(turns_df["role"].cast("string"), lit("")).alias("role")
    message = struct(role, text_column(turns_df).alias("text")).alias("said")
    sortable_turn = struct(turns_df["turn"].isNull(), turns_df["turn"], message)
    conversations_df = turns_df.groupBy(
        turns_df["conv_id"].cast("long").alias("conv_id")
    ).agg(sort_array(collect_list(sortable_turn))["said"].alias("turns"))
    keyed_df = conversations_df.withColumn(
        "path", transform("turns", lambda turn: xxhash64(turn))
    )
    sorted_df = keyed_df.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    return sorted_df.drop("path")


def _pack_conversations(
    conversations: Iterable[_Conversation], max_tree_tokens: int
) -> Iterator[_TreeBuilder]:
    tree = _TreeBuilder()
    for conv_id, turns, tokens in conversations:
        prefix_length = tree.shared_turns(turns)
        new_token_count = sum(len(ids) for ids, _ in tokens[prefix_length:])
        fits = not new_token_count or tree.size + new_token_count <= max_tree_tokens
        if tree.nodes and not (
            prefix_length and fits and len(tree.conversations) < _MAX_TREE_CONVERSATIONS
        ):
            yield tree
            tree, prefix_length = _TreeBuilder(), 0
        tree.add(conv_id, turns, tokens, prefix_length)
    if tree.nodes:
        yield tree


def _tokenize_conversations(
    rows: Iterable[dict], tokenizer: ByteBpe, loss_roles: Sequence[str]
) -> Iterator[_Conversation]:
    for batch in batched(rows, _ROW_BATCH_SIZE):
        conversations = [
            [(turn["role"], turn["text"]) for turn in row["turns"]] for row in batch
        ]
        tokens_by_turn = _tokenize_turns(
            list(set().union(*conversations)), tokenizer, loss_roles
        )
        for row, turns in zip(batch, conversations):
            yield row["conv_id"], turns, [tokens_by_turn[turn] for turn in turns]


def _tokenize_turns(
    turns: Sequence[_Turn], tokenizer: ByteBpe, loss_roles: Sequence[str]
) -> dict[_Turn, _Tokens]:
    """Map each turn to its token ids and loss mask.

    Markers and text are encoded separately so that no token crosses a loss mask boundary.
    """
    encoded = tokenizer.encode_all(
        pa.array([part for turn in turns for part in render_turn(*turn)])
    )
    ids = encoded.values.to_numpy()
    offsets = encoded.offsets.to_numpy()
    mask = np.repeat(
        [(False, role in loss_roles, False) for role, _ in turns], np.diff(offsets)
    )
    spans = (slice(*span) for span in pairwise(offsets[::3]))
    return {turn: (ids[span], mask[span]) for turn, span in zip(turns, spans)}


def _get_context_intervals(node: dict) -> list[list[int]]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    intervals = node["attends"]
    if intervals and intervals[-1][1] == node["start"]:
        return [*intervals[:-1], [intervals[-1][0], node["end"]]]
    return [*intervals, [node["start"], node["end"]]]


def _decode_tree(tree: pa.StructScalar, tokenizer: ByteBpe) -> Iterator[dict]:
    ids = tree["token_ids"].values.to_numpy()
    mask = tree["loss_mask"].values.to_numpy(zero_copy_only=False)
    for conversation in tree["conversations"].as_py():
        intervals = _get_context_intervals(tree["nodes"][conversation["node"]].as_py())
        indices = np.concatenate([np.arange(start, end) for start, end in intervals])
        context_and_loss_ids = ids[np.concatenate([indices, indices[mask[indices]]])]
        decoded = tokenizer.decode(
            list_array(
                context_and_loss_ids, [0, len(indices), len(context_and_loss_ids)]
            )
        )
        formatted, loss_bytes = decoded.to_pylist()
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": formatted,
            "turns": parse_conversation(formatted.decode()),
            "loss_text": unescape(loss_bytes.decode()),
        }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    return (
        pa.RecordBatch.from_pylist(batch, arrow_schema)
        for batch in batched(rows, _ROW_BATCH_SIZE)
    )
