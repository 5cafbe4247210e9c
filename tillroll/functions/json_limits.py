"""Rewrite valid JSON to fit Spark's parser limits, so that one extreme value does not fail the whole document.

The parser is recursive and rejects keys longer than 50,000 characters. A rejected document that may have hit one
of these limits is revalidated by a pushdown automaton that has neither. If it is valid, containers nested deeper
than ``MAX_NESTING_DEPTH`` are replaced by the string ``TOO_DEEP_MARKER``, and oversized keys by a prefix and a hash.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NESTING_DEPTH = 1_500
TOO_DEEP_MARKER = "\ufffenested too deeply\uffff"

_MAX_KEY_LENGTH = 50_000
_TRUNCATED_KEY_LENGTH = 100

_CHARACTER_PATTERN = r'[^"\\\x00-\x1f]'
_ESCAPE_PATTERN = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_STRING_PATTERN = f'"(?:{_CHARACTER_PATTERN}++|{_ESCAPE_PATTERN})*+"'
_SCALAR_PATTERN = r"true|false|null|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# From the first invalid token, the remaining input is consumed as one match that has no state transition.
_TOKEN_PATTERN = (
    rf"\G[ \t\r\n]*+(?:({_STRING_PATTERN}|{_SCALAR_PATTERN}|[\[\]{{}}:,])|(?s:.++))"
)

# Transitions replace the top of the stack based on a token's first character. Stack symbols denote the expected
# input: v = value, a/A = first/next array element, o/O = first/next object key, k = key, c = colon.
_VALUE_START_STATES = {**dict.fromkeys('"tfn-0123456789', ""), "[": "a", "{": "o"}
_STATE_TRANSITIONS = {
    **{
        f"v{first_char}": symbols for first_char, symbols in _VALUE_START_STATES.items()
    },
    **{
        f"a{first_char}": f"{symbols}A"
        for first_char, symbols in _VALUE_START_STATES.items()
    },
    **{
        "a]": "",
        "A]": "",
        "A,": "vA",
        "o}": "",
        "O}": "",
        "O,": "k",
        'o"': "c",
        'k"': "c",
        "c:": "vO",
    },
}


def enforce_parser_limits(column: str) -> Column:
    """Rewrite JSON to fit the parser limits. Return null if it is invalid or too small to have hit a limit."""
    transitions_sql = ", ".join(
        f"'{key}', binary('{symbols}')" for key, symbols in _STATE_TRANSITIONS.items()
    )
    # The state holds the stack (top first) and the positions of tokens that open and close containers over the depth limit.
    cut_positions_sql = f"""aggregate(
        transform(tokens, (token, at) -> struct(left(token, 1) AS start, at + 1 AS number)),
        struct(binary('v') AS stack, array(0) AS cuts),
        (state, token) -> struct(
            concat(try_element_at(map({transitions_sql}), string(substr(state.stack, 1, 1)) || token.start),
                   substr(state.stack, 2)) AS stack,
            CASE WHEN token.start IN (']', '}}') AND length(state.stack) = {MAX_NESTING_DEPTH} + 1
                   OR token.start IN ('[', '{{')
                      AND length(state.stack) - int(substr(state.stack, 1, 1) = binary('v')) = {MAX_NESTING_DEPTH}
                 THEN array_append(state.cuts, token.number) ELSE state.cuts END AS cuts),
        state -> if(length(state.stack) = 0, array_append(state.cuts, size(tokens) + 1), NULL))"""
    truncate_keys_sql = f"""transform(tokens, (token, at) -> if(
        length(token) > {_MAX_KEY_LENGTH} AND get(tokens, at + 1) = ':',
        regexp_extract(token, r'"(?:{_CHARACTER_PATTERN}|{_ESCAPE_PATTERN}){{{_TRUNCATED_KEY_LENGTH}}}', 0) || '...' || sha2(token, 256) || '"',
        token))"""
    rebuild_json_sql = f"""array_join(transform(sequence(0, array_size(cuts) - 2, 2),
        at -> array_join(slice(kept, cuts[at] + 1, cuts[at + 1] - cuts[at] - 1), '')), '"{TOO_DEEP_MARKER}"')"""
    return F.expr(
        f"""CASE WHEN octet_length({column}) > {_MAX_KEY_LENGTH} OR regexp_count({column}, r'[\\[{{]') > {MAX_NESTING_DEPTH}
            THEN transform(array(regexp_extract_all({column}, r'{_TOKEN_PATTERN}', 1)),
                tokens -> zip_with(array({cut_positions_sql}), array({truncate_keys_sql}), (cuts, kept) -> {rebuild_json_sql})[0])[0] END"""
    )
