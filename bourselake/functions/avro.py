"""Decode an Avro container from bytes using the writer schema in its header. Runs on executors.

Spark's Avro data source is an optional package that reads paths, not containers stored in a column.
"""

import json
import struct
import zlib

_MAGIC = b"Obj\x01"
_SYNC_SIZE = 16
_CODECS = {
    b"null": bytes,
    b"deflate": lambda block: zlib.decompress(block, -zlib.MAX_WBITS),
}
_DECODE_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    AttributeError,
    RecursionError,
    MemoryError,
    OverflowError,
    zlib.error,
)


class AvroDecodeError(ValueError):
    """Raised when the input is not a single, complete Avro container."""


def read_container(content: bytes) -> list:
    """Decode all values in the container, with records as dicts. Any corruption raises `AvroDecodeError`."""
    try:
        return _read_blocks(_BinaryDecoder(content))
    except _DECODE_ERRORS as error:
        raise AvroDecodeError(str(error)) from error


class _BinaryDecoder:
    def __init__(self, data: bytes):
        self.data, self.position = data, 0

    def at_end(self) -> bool:
        return self.position == len(self.data)

    def take(self, size: int) -> bytes:
        start, self.position = self.position, self.position + size
        if size < 0 or self.position > len(self.data):
            raise ValueError("cut off")
        return self.data[start : self.position]

    def long(self) -> int:
        zigzag = 0
        for index, byte in enumerate(self.data[self.position : self.position + 10]):
            zigzag |= (byte & 0x7F) << 7 * index
            if byte < 0x80:
                self.position += index + 1
                return (zigzag >> 1) ^ -(zigzag & 1)
        raise ValueError("cut off")

    def choice(self, options: list):
        index = self.long()
        if not 0 <= index < len(options):
            raise ValueError("branch out of range")
        return options[index]

    def values(self, count: int, read_value):
        """Yield `count` values. Zero-byte values such as nulls are all identical, so only the first is yielded."""
        for _ in range(count):
            start = self.position
            yield read_value(self)
            if self.position == start:
                return

    def items(self, read_item):
        while count := self.long():
            if count < 0:
                self.long()
            yield from self.values(abs(count), read_item)


_PRIMITIVE_READERS = {
    "null": lambda decoder: None,
    "boolean": lambda decoder: decoder.take(1) != b"\0",
    "int": _BinaryDecoder.long,
    "long": _BinaryDecoder.long,
    "float": lambda decoder: struct.unpack("<f", decoder.take(4))[0],
    "double": lambda decoder: struct.unpack("<d", decoder.take(8))[0],
    "bytes": lambda decoder: decoder.take(decoder.long()),
    "string": lambda decoder: decoder.take(decoder.long()).decode(),
}


def _build_reader(schema, named_readers: dict):
    """Build a function that decodes one value of `schema`, registering named types in `named_readers`."""
    match schema:
        case str():
            return _PRIMITIVE_READERS.get(schema) or (
                lambda decoder: named_readers[schema.rpartition(".")[2]](decoder)
            )
        case list():
            branch_readers = [_build_reader(branch, named_readers) for branch in schema]
            return lambda decoder: decoder.choice(branch_readers)(decoder)
        case {"type": "array", "items": item_schema}:
            read_item = _build_reader(item_schema, named_readers)
            return lambda decoder: list(decoder.items(read_item))
        case {"type": "map", "values": value_schema}:
            read_key = _PRIMITIVE_READERS["string"]
            read_value = _build_reader(value_schema, named_readers)
            return lambda decoder: dict(
                decoder.items(lambda entry: (read_key(entry), read_value(entry)))
            )
        case {"type": "record" | "enum" | "fixed" as avro_type, "name": name}:
            fields = [
                (field["name"], _build_reader(field["type"], named_readers))
                for field in schema.get("fields", [])
            ]
            named_readers[name.rpartition(".")[2]] = reader = {
                "record": lambda decoder: {
                    field: read_field(decoder) for field, read_field in fields
                },
                "enum": lambda decoder: decoder.choice(schema["symbols"]),
                "fixed": lambda decoder: decoder.take(schema["size"]),
            }[avro_type]
            return reader
    return _build_reader(schema["type"], named_readers)


def _read_blocks(decoder: _BinaryDecoder) -> list:
    if decoder.take(len(_MAGIC)) != _MAGIC:
        raise ValueError("not an Avro container")
    header = _build_reader({"type": "map", "values": "bytes"}, {})(decoder)
    sync_marker = decoder.take(_SYNC_SIZE)
    read_value = _build_reader(json.loads(header["avro.schema"]), {})
    decompress = _CODECS.get(header.get("avro.codec", b"null"))
    if decompress is None:
        raise ValueError("unsupported codec")
    values = []
    while not decoder.at_end():
        count = decoder.long()
        block = _BinaryDecoder(decompress(decoder.take(decoder.long())))
        block_values = list(block.values(count, read_value))
        values += block_values if block.data else block_values * count
        if count < 0 or decoder.take(_SYNC_SIZE) != sync_marker or not block.at_end():
            raise ValueError("damaged block")
    return values
