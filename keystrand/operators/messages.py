"""Stateless transformations of tagged messages, stored as a ``tags`` list or as a line in a record's ``payload``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystrand.functions import tags
from keystrand.functions.text import decode_utf8


@dataclass(frozen=True)
class Dialect:
    """Tag and message type definitions for a feed. The defaults describe a FIX-style session."""

    sender_tag: str = "49"
    recipient_tag: str = "56"
    type_tag: str = "35"
    update_type: str = "X"
    probe_type: str = "P"
    lookup_tag: str = "141"
    lookup_default: str = "red alert"
    order_tag: str = "11"
    earlier_order_tag: str = "41"
    symbol_tag: str = "55"
    quantity_tag: str = "38"
    price_tag: str = "44"

    def is_update(self) -> Column:
        return F.col("msg_type").eqNullSafe(self.update_type)

    def is_probe(self) -> Column:
        return F.col("msg_type").eqNullSafe(self.probe_type)


def from_list(tag: str) -> Column:
    """Extract the value of ``tag`` from the ``tags`` column."""
    return tags.get_entry_value(F.col("tags"), tag)


def from_line(tag: str) -> Column:
    """Extract the value of ``tag`` from the ``line`` column."""
    return tags.extract_line_value(F.col("line"), tag)


def filter_complete_messages(messages: DataFrame) -> DataFrame:
    """Return the messages whose ``tags`` contain no nulls."""
    return messages.where(tags.is_complete(F.col("tags")))


def with_payload_line(records: DataFrame) -> DataFrame:
    """Add ``line`` by decoding ``payload``. Null or invalid UTF-8 payloads give null."""
    return records.withColumn("line", decode_utf8(F.col("payload")))


def with_encoded_line(messages: DataFrame) -> DataFrame:
    """Add ``line`` by encoding ``tags``. Incomplete messages cannot be encoded and give null."""
    entries = F.col("tags")
    return messages.withColumn(
        "line", F.when(tags.is_complete(entries), tags.encode_line(entries))
    )


def with_header(
    messages: DataFrame,
    dialect: Dialect = Dialect(),
    get_tag_value: Callable[[str], Column] = from_list,
) -> DataFrame:
    """Add ``sender``, ``msg_type`` and ``stores`` (the lookup value that an update writes for later probes)."""
    return messages.withColumns(
        {
            "sender": get_tag_value(dialect.sender_tag),
            "msg_type": get_tag_value(dialect.type_tag),
        }
    ).withColumn(
        "stores", F.when(dialect.is_update(), get_tag_value(dialect.lookup_tag))
    )


def addressed_to(
    messages: DataFrame, recipients: Sequence[str], dialect: Dialect = Dialect()
) -> DataFrame:
    """Return the messages whose ``recipient`` exactly matches one of ``recipients``."""
    with_recipient_df = messages.withColumn(
        "recipient", from_list(dialect.recipient_tag)
    )
    return with_recipient_df.where(F.col("recipient").isin(list(recipients)))


def explode_lines(records: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode each payload into one row per distinct tag, with ``keep_cols``, ``tag``, ``val`` and ``token_pos``."""
    entries = tags.deduplicate_entries(tags.decode_line(decode_utf8(F.col("payload"))))
    return records.select(*keep_cols, F.inline(entries)).select(
        *keep_cols, "tag", "val", F.col("pos").alias("token_pos")
    )


def inspect_payloads(records: DataFrame) -> DataFrame:
    """Add ``is_utf8``, ``text``, ``n_chars`` and ``wire`` (the bytes after a round trip through Spark's string type)."""
    payload_str = F.col("payload").cast("string")
    return records.withColumns(
        {"is_utf8": F.is_valid_utf8(payload_str), "text": decode_utf8(F.col("payload"))}
    ).withColumns({"n_chars": F.length("text"), "wire": payload_str.cast("binary")})


def find_round_trip_mismatches(messages: DataFrame) -> DataFrame:
    """Return the tags whose value changes when a message is encoded as a line and decoded again.

    ``sent_val`` is null for tags introduced by the round trip, and ``decoded_val`` is null for tags it drops.
    """

    def contains_delimiter(entry: Column) -> Column:
        return (
            entry["val"].contains("|")
            | entry["tag"].contains("|")
            | entry["tag"].contains("=")
        )

    entries = F.col("tags")
    value_pairs = F.map_zip_with(
        tags.entries_to_map(entries),
        tags.entries_to_map(tags.decode_line(tags.encode_line(entries))),
        lambda _, sent_val, decoded_val: F.struct(
            sent_val.alias("sent_val"), decoded_val.alias("decoded_val")
        ),
    )
    return (
        filter_complete_messages(messages)
        .where(F.exists(entries, contains_delimiter))
        .select("seq", F.explode(value_pairs).alias("tag", "values"))
        .select("seq", "tag", "values.*")
        .where(~F.col("sent_val").eqNullSafe(F.col("decoded_val")))
    )


def parse_orders(messages: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Strictly parse ``sender``, ``quantity`` and ``price`` from messages that have a quantity or a price.

    A sender is required. If validation fails, ``bad_tag`` holds the first invalid tag and all three are null.
    """
    raw_df = filter_complete_messages(messages).select(
        "seq",
        "tags",
        from_list(dialect.sender_tag).alias("sender"),
        from_list(dialect.quantity_tag).alias("quantity"),
        from_list(dialect.price_tag).alias("price"),
    )
    sender = F.col("sender")
    quantity = F.col("quantity")
    price = F.col("price")
    parsed_cols = {
        "sender": sender,
        "quantity": tags.parse_strict_integer(quantity),
        "price": tags.parse_strict_price(price),
    }
    bad_tag = (
        F.when(sender.isNull() | (sender == ""), dialect.sender_tag)
        .when(
            quantity.isNotNull() & parsed_cols["quantity"].isNull(),
            dialect.quantity_tag,
        )
        .when(price.isNotNull() & parsed_cols["price"].isNull(), dialect.price_tag)
    )
    return (
        raw_df.where(quantity.isNotNull() | price.isNotNull())
        .withColumn("bad_tag", bad_tag)
        .withColumns(
            {
                name: F.when(F.col("bad_tag").isNull(), value)
                for name, value in parsed_cols.items()
            }
        )
    )
