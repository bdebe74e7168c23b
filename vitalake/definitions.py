"""DuckDB SQL reference implementations that the tests compare job results against.

Each `.sql` file is located next to the code it describes and is named after its result. A file can
select from the input tables and from other files, referenced as `{{name}}`. Macros provide
commonly used expressions.
"""

import re
from pathlib import Path

_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_SPLIT_FIELDS_SQL = """list_transform(
    regexp_extract_all($x || '{0}', '("(?:[^"]|"")*"|[^{0}]*)[{0}]', 1),
    lambda cut: if(cut LIKE '"%"', replace(cut[2:-2], '""', '"'), cut))"""
_SQL_MACROS = {
    "READ_INT": """CASE WHEN regexp_full_match($x, ' *[+-]?[0-9]+ *')
        THEN try_cast(trim($x) AS INTEGER) END""",
    "READ_DATE": f"""CASE
        WHEN contains($x, '0000') THEN NULL
        WHEN regexp_full_match($x, '\\d{{4}}-\\d\\d-\\d\\d( {_TIME_PATTERN}:[0-5][0-9])?')
            THEN try_strptime($x[:10], '%Y-%m-%d')
        WHEN regexp_full_match($x, '\\d\\d/\\d\\d/\\d{{4}}( {_TIME_PATTERN})?')
            THEN coalesce(try_strptime($x[:10], '%d/%m/%Y'), try_strptime($x[:10], '%m/%d/%Y'))
        END::DATE""",
    "AGE_BAND": """CASE WHEN $x >= 85 THEN '85+'
        WHEN $x >= 0 THEN concat($x - $x % 5, '-', $x - $x % 5 + 4) END""",
    "LATIN_1": """coalesce(array_to_string(list_transform(
        regexp_extract_all($x, '..'), lambda byte: chr(('0x' || byte)::INTEGER)), ''), '')""",
    "COMMA_FIELDS": _SPLIT_FIELDS_SQL.format(","),
    "BAR_FIELDS": _SPLIT_FIELDS_SQL.format("|"),
}


def load_sql_definitions(*extra_folders: Path) -> dict[str, str]:
    """Load all definitions by name, each expanded to one query over only the input tables."""
    folders = [Path(__file__).parent, *extra_folders]
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in folder.rglob("*.sql")
    }

    def inline_refs(name: str) -> str:
        return re.sub(
            r"{{(\w+)}}", lambda match: f"(\n{inline_refs(match[1])})", templates[name]
        )

    return {name: _expand_macros(inline_refs(name)) for name in sorted(templates)}


def _expand_macros(sql: str) -> str:
    pattern = rf"({'|'.join(_SQL_MACROS)})\(([^()]+)\)"
    return re.sub(
        pattern, lambda match: f"({_SQL_MACROS[match[1]].replace('$x', match[2])})", sql
    )
