"""Columnar batch encoding, decoding and merging of Mapbox Vector Tiles (MVT 2)."""

import struct
import zlib
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plinth.kernels.binary import (
    to_buffers,
    extract_byte_ranges,
    encode_fixed_width,
    join,
    concat_by_counts,
    read_varints,
    scatter_to_rows,
    unpack_varints,
    unzigzag,
    encode_varints,
    zigzag_encode,
)
from plinth.kernels.clip import EXTENT
from plinth.kernels.ragged import (
    counts_to_offsets,
    parent_indices,
    slices_by_size,
    concat_ranges,
)
from plinth.kernels.shapes import Shapes

# Protobuf tags (field number and wire type) of the MVT messages, and the geometry command ids.
TILE_LAYER = 0x1A
LAYER_NAME = 0x0A
LAYER_FEATURE = 0x12
LAYER_KEY = 0x1A
LAYER_VALUE = 0x22
LAYER_EXTENT = 0x28
LAYER_VERSION = 0x78
FEATURE_TAGS = 0x12
FEATURE_TYPE = 0x18
FEATURE_GEOMETRY = 0x22
STRING = 0x0A
FLOAT = 0x15
DOUBLE = 0x19
INT = 0x20
UINT = 0x28
SINT = 0x30
BOOL = 0x38
MOVE_TO, LINE_TO, CLOSE_PATH = 1, 2, 7
POLYGON_TYPE, VERSION = 3, 2
# A mixed-type attribute has one column per type, distinguished by the suffix after this separator.
VARIANT_SEPARATOR = "\N{UNIT SEPARATOR}"

_DECODE_CHUNK_BYTES = 1 << 18


def gzipped(content: bytes) -> bytes:
    """Gzip without a timestamp so that the output is deterministic."""
    return zlib.compress(content, wbits=31)


def encode_commands(shapes: Shapes) -> pa.Array:
    """Encode shapes with integer coordinates as MVT geometry commands."""
    n_vertices = shapes.ring_sizes - 1
    words = np.empty(2 * n_vertices.sum() + 3 * len(n_vertices), np.int64)
    ring_offsets = counts_to_offsets(2 * n_vertices + 3)
    (
        words[ring_offsets[:-1]],
        words[ring_offsets[:-1] + 3],
        words[ring_offsets[1:] - 1],
    ) = (8 | MOVE_TO, n_vertices - 1 << 3 | LINE_TO, CLOSE_PATH)
    coord_idx = concat_ranges(ring_offsets[:-1] + 2, n_vertices, 2)
    coord_idx[counts_to_offsets(n_vertices)[:-1]] -= 1
    row, x, y, _, _ = shapes.edges
    same_row = np.diff(row, prepend=-1) == 0
    words[coord_idx], words[coord_idx + 1] = (
        zigzag_encode(coords - np.roll(coords, 1) * same_row) for coords in (x, y)
    )
    return concat_by_counts(encode_varints(words), shapes.sum_rings(2 * n_vertices + 3))


def decode_commands(commands: pa.Array) -> Shapes:
    """Decode polygon commands into shapes, in chunks because decoding needs many times the input size in memory."""
    chunks = list(slices_by_size(np.diff(to_buffers(commands)[1]), _DECODE_CHUNK_BYTES))
    return (
        Shapes.concat([_decode_command_chunk(commands[chunk]) for chunk in chunks])
        if len(chunks) > 1
        else _decode_command_chunk(commands)
    )


def _decode_command_chunk(commands: pa.Array) -> Shapes:
    """Decode one chunk of geometry commands, vectorised across rows."""
    data, offsets = to_buffers(commands)
    words, word_starts = unpack_varints(data)
    row_offsets = np.searchsorted(word_starts, offsets)
    rows = np.arange(len(commands))
    cursor = row_offsets[:-1]
    batches = [np.empty((4, 0), np.int64)]
    while (active := cursor < row_offsets[rows + 1]).any():
        rows, cursor = rows[active], cursor[active]
        command_id = words[cursor] & 7
        count = np.minimum(
            (words[cursor] >> 3) * (command_id != CLOSE_PATH),
            (row_offsets[rows + 1] - cursor - 1) // 2,
        )
        batches.append(np.array([cursor + 1, count, rows, command_id == MOVE_TO]))
        cursor = cursor + 1 + 2 * count
    parsed_commands = np.concatenate(batches, axis=1)
    start, count, row, is_move_to = parsed_commands[:, np.argsort(parsed_commands[0])]
    coord_idx = concat_ranges(start, count, 2)
    point_row = np.repeat(row, count)
    first_point = counts_to_offsets(np.bincount(point_row, minlength=len(commands)))[
        point_row
    ]
    x, y = (
        prefix_sums[1:] - prefix_sums[first_point]
        for prefix_sums in (
            counts_to_offsets(unzigzag(words[coord_idx + axis])) for axis in (0, 1)
        )
    )
    ring_row = row[is_move_to == 1]
    rings = Shapes(
        x,
        y,
        np.zeros_like(ring_row),
        ring_row,
        np.ones(len(ring_row), bool),
        np.zeros(len(commands), bool),
    )
    rings = rings.redrawn(x, y, np.repeat(np.cumsum(is_move_to) - 1, count))
    return rings.with_outer(
        (rings.ring_areas > 0) | (concat_ranges(0, rings.n_rings) == 0)
    )


def encode_tiles(
    layer_names: pa.Array,
    feature_counts: np.ndarray,
    commands: pa.Array,
    attributes: Mapping[str, pa.Array],
) -> pa.Array:
    """Encode one single-layer tile per layer name; tile ``k`` holds the next ``feature_counts[k]`` features.

    Null and non-finite values are omitted, and each tile stores only the keys and values that it uses.
    """
    return _encode_layers(
        layer_names,
        np.full(len(feature_counts), EXTENT),
        feature_counts,
        _encode_polygon_fields(commands),
        _build_tags(attributes),
    )


def encode_layer_part(
    commands: pa.Array, attributes: Mapping[str, pa.Array], value_offset: int
) -> tuple[bytes, int]:
    """Encode a chunk of a layer's features and their values, with value indices starting at ``value_offset``.

    Return the encoded bytes and the number of values written.
    """
    tags = _build_tags(attributes)
    features = _features(
        _encode_polygon_fields(commands),
        tags.feature,
        tags.key,
        value_offset + tags.value,
    )
    fields = pa.concat_arrays(
        [_encode_length_delimited(LAYER_VALUE, tags.values), features]
    )
    return to_buffers(fields)[0].tobytes(), len(tags.values)


def encode_layer_header(name: str, keys: Sequence[str], body_size: int) -> bytes:
    """Encode the header of a tile whose body is ``body_size`` bytes of ``encode_layer_part`` output."""
    header = (
        _encode_field(LAYER_VERSION, VERSION)
        + _encode_field(LAYER_NAME, name.encode())
        + _encode_field(LAYER_EXTENT, EXTENT)
    )
    header += b"".join(
        _encode_field(LAYER_KEY, key.partition(VARIANT_SEPARATOR)[0].encode())
        for key in sorted(keys)
    )
    return bytes([TILE_LAYER]) + _encode_varint(len(header) + body_size) + header


class _Tags(NamedTuple):
    """Dictionary-encoded properties in feature order, as indices into ``keys`` and the serialised ``values``."""

    feature: np.ndarray
    key: np.ndarray
    value: np.ndarray
    keys: pa.Array
    values: pa.Array


def _build_tags(attributes: Mapping[str, pa.Array]) -> _Tags:
    keys = sorted(attributes)
    value_messages = [pa.array([], pa.binary())]
    value_idx = np.full((max(map(len, attributes.values()), default=0), len(keys)), -1)
    for key_idx, column in enumerate(map(attributes.get, keys)):
        if pa.types.is_floating(column.type):
            column = pc.if_else(pc.is_finite(column), column, None)
        encoded = column.dictionary_encode()
        value_idx[:, key_idx] = pc.add(
            encoded.indices, sum(map(len, value_messages))
        ).fill_null(-1)
        value_messages.append(_encode_values(encoded.dictionary))
    feature_idx, key_idx = np.nonzero(value_idx >= 0)
    names = pa.array(
        [name.partition(VARIANT_SEPARATOR)[0] for name in keys], pa.binary()
    ).dictionary_encode()
    return _Tags(
        feature_idx,
        names.indices.to_numpy()[key_idx],
        value_idx[feature_idx, key_idx],
        names.dictionary,
        pa.concat_arrays(value_messages),
    )


def _encode_polygon_fields(commands: pa.Array) -> pa.Array:
    return join(
        _encode_field(FEATURE_TYPE, POLYGON_TYPE),
        _encode_length_delimited(FEATURE_GEOMETRY, commands),
    )


def _features(
    non_tag_fields: pa.Array,
    feature_idx: np.ndarray,
    key_idx: np.ndarray,
    value_idx: np.ndarray,
) -> pa.Array:
    tags = concat_by_counts(
        encode_varints(np.column_stack([key_idx, value_idx]).ravel()),
        2 * np.bincount(feature_idx, minlength=len(non_tag_fields)),
    )
    return _encode_length_delimited(
        LAYER_FEATURE,
        join(_encode_length_delimited(FEATURE_TAGS, tags), non_tag_fields),
    )


def _encode_layers(
    names: pa.Array,
    extents: np.ndarray,
    feature_counts: np.ndarray,
    non_tag_fields: pa.Array,
    tags: _Tags,
) -> pa.Array:
    layer_idx = parent_indices(feature_counts)[tags.feature]

    def encode_dictionaries(
        field_tag: int, dictionary: pa.Array, indices: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Encode the entries each layer uses from a shared dictionary, and remap ``indices`` to be layer-local."""
        encoded = pa.array(layer_idx << 32 | indices).dictionary_encode()
        entry_layer, entry_idx = np.divmod(encoded.dictionary.to_numpy(), 1 << 32)
        sizes = np.bincount(entry_layer, minlength=len(feature_counts))
        return (
            concat_by_counts(
                _encode_length_delimited(field_tag, dictionary).take(entry_idx), sizes
            ),
            encoded.indices.to_numpy() - counts_to_offsets(sizes)[layer_idx],
        )

    layer_keys, key_idx = encode_dictionaries(LAYER_KEY, tags.keys, tags.key)
    layer_values, value_idx = encode_dictionaries(LAYER_VALUE, tags.values, tags.value)
    layers = join(
        _encode_field(LAYER_VERSION, VERSION),
        _encode_length_delimited(LAYER_NAME, names.cast(pa.binary())),
        bytes([LAYER_EXTENT]),
        encode_varints(extents),
        layer_keys,
        layer_values,
        concat_by_counts(
            _features(non_tag_fields, tags.feature, key_idx, value_idx), feature_counts
        ),
    )
    return _encode_length_delimited(TILE_LAYER, layers)


def _encode_values(values: pa.Array) -> pa.Array:
    if pa.types.is_floating(values.type):
        return join(bytes([DOUBLE]), encode_fixed_width(values.to_numpy(), "<f8"))
    if pa.types.is_integer(values.type):
        return join(
            bytes([SINT]),
            encode_varints(zigzag_encode(values.to_numpy().astype(np.int64))),
        )
    if pa.types.is_boolean(values.type):
        return join(
            bytes([BOOL]), encode_varints(values.to_numpy(zero_copy_only=False))
        )
    return _encode_length_delimited(STRING, values.cast(pa.string()).cast(pa.binary()))


def _encode_length_delimited(tag: int, payloads: pa.Array) -> pa.Array:
    return join(
        bytes([tag]), encode_varints(pc.binary_length(payloads).to_numpy()), payloads
    )


class ParsedTiles:
    """The parsed layers and features of a batch of tiles, in input order.

    ``tile``, ``names``, ``extents`` and ``n_features`` have one entry per layer.
    """

    def __init__(self, tiles: Sequence[bytes]):
        repeated_fields = {LAYER_KEY: [], LAYER_VALUE: [], LAYER_FEATURE: []}
        layers = []
        for tile_idx, tile in enumerate(tiles):
            for message in (
                payload for tag, payload in _fields(tile) if tag == TILE_LAYER
            ):
                layers.append(
                    (
                        tile_idx,
                        *_parse_layer(message, repeated_fields),
                        *map(len, repeated_fields.values()),
                    )
                )
        tile, names, extents, *end_offsets = zip(*layers) if layers else [()] * 6
        self.tile = np.array(tile, np.int64)
        self.extents = np.array(extents, np.int64)
        self.names = pa.array(names, pa.binary()).cast(pa.string())
        n_keys, n_values, self.n_features = np.diff(
            np.array(end_offsets, np.int64), prepend=0
        )
        keys, values, features = (
            pa.array(items, pa.binary()) for items in repeated_fields.values()
        )
        self._data, self._fields, self._n = *_scan_fields(features), len(features)

        data, offsets = to_buffers(self._payloads(FEATURE_TAGS))
        words, word_starts = unpack_varints(data)
        n_words = np.diff(np.searchsorted(word_starts, offsets))
        feature_idx = parent_indices(n_words // 2)
        layer_idx = parent_indices(self.n_features)[feature_idx]
        key_idx = words[0::2]
        value_idx = words[1::2]
        if (
            (n_words % 2).any()
            or (key_idx >= n_keys[layer_idx]).any()
            or (value_idx >= n_values[layer_idx]).any()
        ):
            raise ValueError("a feature names a property that its layer does not list")
        keys = keys.dictionary_encode()
        values = values.dictionary_encode()
        key_idx = keys.indices.to_numpy()[
            counts_to_offsets(n_keys)[layer_idx] + key_idx
        ]
        value_idx = values.indices.to_numpy()[
            counts_to_offsets(n_values)[layer_idx] + value_idx
        ]
        self._tags = _Tags(
            feature_idx, key_idx, value_idx, keys.dictionary, values.dictionary
        )

    def commands(self) -> pa.Array:
        return self._payloads(FEATURE_GEOMETRY)

    def property(self, name: str) -> tuple[list, pa.Array]:
        """Return a property's distinct values and each feature's index into them (null if it lacks the property)."""
        matches_key = self._tags.key == self._tags.keys.index(name.encode()).as_py()
        value_idx, inverse = np.unique(
            self._tags.value[matches_key], return_inverse=True
        )
        values = list(map(_decode_value, self._tags.values.take(value_idx).to_pylist()))
        return values, scatter_to_rows(
            pa.array(inverse), self._tags.feature[matches_key], self._n
        )

    def merged(self, group_sizes: np.ndarray) -> pa.Array:
        """Merge each group of ``group_sizes[k]`` consecutive tiles, keeping all features and combining layers by name."""
        merge_keys = parent_indices(group_sizes)[self.tile] << 32 | pc.rank(
            self.names, tiebreaker="dense"
        ).to_numpy().astype(np.int64)
        unique_keys, first_layer, merged_layer = np.unique(
            merge_keys, return_index=True, return_inverse=True
        )
        if (self.extents != self.extents[first_layer][merged_layer]).any():
            raise ValueError("layers of one name come with different extents")
        feature_layer = np.repeat(merged_layer, self.n_features)
        order = np.argsort(feature_layer, kind="stable")
        n_tags = np.bincount(self._tags.feature, minlength=self._n)
        tag_idx = concat_ranges(counts_to_offsets(n_tags)[order], n_tags[order])
        tags = self._tags._replace(
            feature=parent_indices(n_tags[order]),
            key=self._tags.key[tag_idx],
            value=self._tags.value[tag_idx],
        )

        feature_idx, _, start, _, end = self._fields[:, self._fields[1] != FEATURE_TAGS]
        non_tag_fields = concat_by_counts(
            extract_byte_ranges(self._data, start, end - start),
            np.bincount(feature_idx, minlength=self._n),
        )
        feature_counts = np.bincount(feature_layer, minlength=len(unique_keys))
        layers = _encode_layers(
            self.names.take(first_layer),
            self.extents[first_layer],
            feature_counts,
            non_tag_fields.take(order),
            tags,
        )
        return concat_by_counts(
            layers, np.bincount(unique_keys >> 32, minlength=len(group_sizes))
        )

    def _payloads(self, tag: int) -> pa.Array:
        feature_idx, _, _, start, end = self._fields[:, self._fields[1] == tag]
        return concat_by_counts(
            extract_byte_ranges(self._data, start, end - start),
            np.bincount(feature_idx, minlength=self._n),
        )


def _parse_layer(
    message: bytes, repeated_fields: Mapping[int, list[bytes]]
) -> tuple[bytes, int]:
    """Append a layer's keys, values and features to ``repeated_fields``, and return its name and extent."""
    field_values = {LAYER_NAME: b"", LAYER_EXTENT: EXTENT}
    pos = 0
    end = len(message)
    while pos < end:
        if (items := repeated_fields.get(message[pos])) is not None and (
            length := message[pos + 1]
        ) < 0x80:
            pos += 2 + length
            items.append(message[pos - length : pos])
        else:
            tag, field_values[tag], pos = _read_field(message, pos)
            if items is not None:
                items.append(field_values[tag])
    if pos > end:
        raise ValueError("a vector tile is cut short")
    return field_values[LAYER_NAME], field_values[LAYER_EXTENT]


def _scan_fields(messages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Locate all protobuf fields, vectorised across messages.

    Return the data buffer and each field's message index, tag, start offset, payload offset and end offset.
    """
    data, offsets = to_buffers(messages)
    rows = np.arange(len(messages))
    cursor = offsets[:-1]
    batches = [np.empty((5, 0), np.int64)]
    while (active := cursor < offsets[rows + 1]).any():
        rows, cursor = rows[active], cursor[active]
        tag, payload_start = read_varints(data, cursor)
        end = payload_start + np.where(tag & 7 == 1, 8, 4)
        has_varint = tag & 5 == 0
        varint, payload_start[has_varint] = read_varints(
            data, payload_start[has_varint]
        )
        end[has_varint] = payload_start[has_varint] + varint * (
            tag[has_varint] & 7 == 2
        )
        if ((end < payload_start) | (end > offsets[rows + 1])).any():
            raise ValueError("a vector tile is cut short")
        batches.append(np.array([rows, tag, cursor, payload_start, end]))
        cursor = end
    fields = np.concatenate(batches, axis=1)
    return data, fields[:, np.argsort(fields[2])]


def count_features(tile: bytes) -> Iterator[tuple[str, int]]:
    """Yield each layer's name and feature count. Faster than ``ParsedTiles`` because it skips over short fields."""
    for layer in (value for tag, value in _fields(tile) if tag == TILE_LAYER):
        name, count, pos, end = b"", 0, 0, len(layer)
        while pos < end:
            tag = layer[pos]
            if (tag == LAYER_FEATURE or tag == LAYER_VALUE) and (
                length := layer[pos + 1]
            ) < 0x80:
                pos += 2 + length
            else:
                tag, value, pos = _read_field(layer, pos)
                name = value if tag == LAYER_NAME else name
            if tag == LAYER_FEATURE:
                count += 1
        yield name.decode(), count


def _decode_value(message: bytes) -> object:
    tag, value = next(_fields(message), (None, None))
    if tag == STRING:
        return value.decode(errors="replace")
    if tag in (FLOAT, DOUBLE):
        return struct.unpack("<f" if tag == FLOAT else "<d", value)[0]
    if tag == INT:
        return value - (value >> 63 << 64)
    return {UINT: int, SINT: unzigzag, BOOL: bool}.get(tag, lambda _: None)(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_field(tag: int, value: int | bytes) -> bytes:
    wire_type = tag & 7
    return _encode_varint(tag) + (
        _encode_varint(value)
        if wire_type == 0
        else _encode_varint(len(value)) + value if wire_type == 2 else value
    )


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while (byte := data[pos]) >= 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | byte << shift, pos + 1


def _read_field(message: bytes, pos: int) -> tuple[int, int | bytes, int]:
    tag, pos = (
        (message[pos], pos + 1) if message[pos] < 0x80 else _read_varint(message, pos)
    )
    wire_type = tag & 7
    if wire_type in (0, 2):
        value_or_length, pos = (
            (message[pos], pos + 1)
            if message[pos] < 0x80
            else _read_varint(message, pos)
        )
    else:
        value_or_length = {1: 8, 5: 4}[wire_type]
    if wire_type and pos + value_or_length > len(message):
        raise ValueError("a vector tile is cut short")
    return (
        (tag, message[pos : pos + value_or_length], pos + value_or_length)
        if wire_type
        else (tag, value_or_length, pos)
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos, end = 0, len(message)
    while pos < end:
        tag, value, pos = _read_field(message, pos)
        yield tag, value
