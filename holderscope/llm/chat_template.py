"""Render conversation turns as a training text with a loss mask, and parse it back into turns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holderscope.llm.documents import (
    bind_once,
    restore_input_columns,
    prefix_sums,
    prefix_input_columns,
    text_or_empty,
    with_columns_no_inline,
)

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``opening``, role, ``separator``, text and ``closing``.

    Text is escaped to prevent turn injection: existing backslashes are doubled, and a backslash is
    inserted after the first character of every embedded marker.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(
            len(marker) < 2 or ESCAPE in marker
            for marker in (*self._markers, self.separator)
        ):
            raise ValueError("markers need two or more characters, and no backslash")

    def render(self, chats: DataFrame) -> DataFrame:
        """Render the ``turns`` column, adding ``formatted`` and ``loss_spans``.

        Each span holds the zero-based ``start`` and the ``length``, in UTF-8 bytes, of a text from
        the trained role. Null roles and texts are treated as empty. An empty array renders as an
        empty string and a null array as null. Other columns pass through unless an output column
        has the same name.
        """

        def format_turn(turn: Column) -> Column:
            role = _escape(text_or_empty(turn["role"]), *self._markers, self.separator)
            return F.struct(
                F.concat(F.lit(self.opening), role, F.lit(self.separator)).alias(
                    "head"
                ),
                _escape(text_or_empty(turn["text"]), *self._markers).alias("body"),
                (turn["role"] == self.trained_role).alias("trained"),
            )

        def make_loss_span(turn: Column, end: Column) -> Column:
            length = F.octet_length(turn["body"])
            start = end - len(self.closing.encode()) - length
            return F.when(
                turn["trained"], F.struct(start.alias("start"), length.alias("length"))
            )

        df = with_columns_no_inline(
            prefix_input_columns(chats), turns=F.transform("input_turns", format_turn)
        )
        texts = F.transform(
            "turns", lambda t: F.concat(t["head"], t["body"], F.lit(self.closing))
        )
        end_offsets = prefix_sums(F.transform(texts, lambda text: F.octet_length(text)))
        spans = F.filter(
            F.zip_with("turns", end_offsets, make_loss_span),
            lambda span: span.isNotNull(),
        )
        df = with_columns_no_inline(
            df, formatted=F.array_join(texts, ""), loss_spans=spans
        )
        return restore_input_columns(
            df, formatted=df.formatted, loss_spans=df.loss_spans
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""
        pattern = "(?s)" + "(.*?)".join(
            map(_quote_regex, (self.opening, self.separator, self.closing))
        )
        roles, texts = (
            F.transform(
                F.regexp_extract_all(formatted, F.lit(pattern), group), _unescape
            )
            for group in (1, 2)
        )
        return F.arrays_zip(roles, texts).cast(
            "array<struct<role: string, text: string>>"
        )

    @property
    def _markers(self) -> tuple[str, str]:
        return self.opening.strip(), self.closing.strip()


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""

    def extract_span(data: Column, span: Column) -> Column:
        return _unescape(
            F.substring(data, span["start"] + 1, span["length"]).cast("string")
        )

    return bind_once(
        formatted.cast("binary"),
        lambda data: F.transform(spans, lambda s: extract_span(data, s)),
    )


def _escape(text: Column, *markers: str) -> Column:
    pattern = "|".join(
        f"(?<={_quote_regex(marker[0])})(?={_quote_regex(marker[1:])})"
        for marker in markers
    )
    return F.regexp_replace(
        F.replace(text, F.lit(ESCAPE), F.lit(2 * ESCAPE)), pattern, 2 * ESCAPE
    )


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
