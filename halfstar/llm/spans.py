"""SQL expressions that find and replace text spans in near-linear time.

Offsets are zero-based code point indices with exclusive ends. All expressions are row-local.
"""

from __future__ import annotations

CONTEXT_CHARS = 32


def quoted(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def let(body: str, /, **bindings: str) -> str:
    """Wrap `body` in SQL bindings, each evaluated once. A binding can reference earlier ones.

    Spark would otherwise re-evaluate a shared expression for every element a lambda is applied to.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan_sql(values: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan over a `let`-bound array of counts.

    `combine_template` is a format string with two placeholders. The stride doubles on each pass,
    because appending one running total at a time would copy the array for every element.
    """
    previous_sql = "coalesce(get(totals, place - shiftleft(1, pass)), 0)"
    step_sql = f"transform(totals, (total, place) -> {combine_template.format('total', previous_sql)})"
    passes_sql = f"sequence(0, length(bin(size({values}))) - 1)"
    return f"aggregate({passes_sql}, {values}, (totals, pass) -> {step_sql})"


def find_matches_sql(text: str, pattern: str, kind: str) -> str:
    """Build SQL that finds the leftmost non-overlapping regex matches.

    Each match is a struct `(kind, start, end, value, before, after)`. `before` and `after` hold the
    surrounding context, truncated at the adjacent matches.
    """
    match_struct_sql = (
        f"named_struct('kind', '{kind}', 'start', ends[i] - length(value), 'end', ends[i], "
        f"'value', value, 'before', right(gaps[i], {CONTEXT_CHARS}), "
        f"'after', left(gaps[i + 1], {CONTEXT_CHARS}))"
    )
    spans_sql = let(
        f"transform(found, (value, i) -> {match_struct_sql})",
        gaps=f"split({text}, {quoted(pattern)})",
        strides="transform(found, (value, i) -> length(gaps[i]) + length(value))",
        ends=prefix_scan_sql("strides", "{} + {}"),
    )
    matches_sql = f"regexp_extract_all({text}, {quoted(pattern)}, 0)"
    return let(f"if(size(found) = 0, array(), {spans_sql})", found=matches_sql)


def max_preceding_end_sql(spans: str) -> str:
    """Build SQL for the maximum end offset of the spans preceding each `let`-bound span.

    The result has one extra trailing element: the maximum over all spans.
    """
    return let(
        prefix_scan_sql("ends", "greatest({}, {})"),
        ends=f"array_prepend({spans}.end, 0)",
    )


def redact_spans_sql(text: str, spans: str) -> str:
    """Build SQL that replaces each `let`-bound span with `[KIND]`. Spans must be sorted by start.

    Overlapping spans share the first one's placeholder. The text is sliced as UTF-32 for
    constant-time indexing. Each slice is prefixed with a byte order mark so that decoding does not
    strip a leading U+FEFF that belongs to the text.
    """

    def substring_sql(start: str, end: str) -> str:
        bytes_sql = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {bytes_sql}), 'UTF-32')"

    segment_sql = (
        f"concat({substring_sql('reach[i]', 'span.start')}, '[', upper(span.kind), ']')"
    )
    segments_sql = (
        f"transform({spans}, (span, i) -> if(span.start < reach[i], '', {segment_sql}))"
    )
    suffix_sql = substring_sql("element_at(reach, -1)", f"length({text})")
    redacted_sql = let(
        f"concat(array_join({segments_sql}, ''), {suffix_sql})",
        wide=f"encode({text}, 'UTF-32')",
        reach=max_preceding_end_sql(spans),
    )
    return f"if(size({spans}) = 0, {text}, {redacted_sql})"
