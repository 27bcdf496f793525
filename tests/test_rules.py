"""Tests for compiled rules against a Python reference implementation of each condition."""

import io
import itertools
import re
import zipfile
from decimal import Decimal
from xml.sax.saxutils import escape, quoteattr

import pytest

from dealvault.rules.book import RuleBook
from dealvault.rules.conditions import rule_validation
from dealvault.rules.predicates import Dialect
from dealvault.rules.tagging import tag_deals_batch
from dealvault.sources.workbook import read_workbook_rows
from tests.support.rows import make_df, product, rule, write_inputs

# Some of these values mimic SQL injection attempts; they are synthetic test data.
TEXT_VALUES = [
    "",
    " ",
    "Soap",
    "sOAP bar",
    "ÉLQO",
    "élqo",
    "e\u0301lqo",
    "İz",
    "ΟΔΟΣ",
    "Σ",
    "\u212a",
    "k",
]
TEXT_VALUES += [
    "50%",
    "a_b",
    "a.b",
    "x' OR '1'='1",
    "\\",
    "${env:HOME}",
    "a,b",
    "line\nbreak",
    "🎁",
    "\ue000",
]
NUMERIC_STRINGS = [
    "0",
    "-1",
    "4.3",
    "4.30001",
    "10",
    " 10.00 ",
    "9.999",
    "1e1",
    "1e400",
    "-1e400",
    "1e-400",
]


def evaluate_condition(column_value, operator, value, dialect):
    if column_value is None:
        return False
    operands = (
        [operand.strip(" \t\r\n") for operand in value.split(",")]
        if operator in ("IN", "BETWEEN")
        else [value]
    )
    if not isinstance(column_value, str):
        column_value, operands = Decimal(str(column_value)), [
            Decimal(operand) for operand in operands
        ]
    elif dialect is Dialect.RECORD:
        column_value, operands = column_value.lower(), [
            operand.lower() for operand in operands
        ]
    elif operator == "CONTAINS":
        column_value, *operands = (
            re.sub("[A-Z]", lambda match: match[0].lower(), text)
            for text in (column_value, value)
        )
    predicates = {
        "CONTAINS": lambda: operands[0] in column_value,
        "STARTS_WITH": lambda: column_value.startswith(operands[0]),
        "ENDS_WITH": lambda: column_value.endswith(operands[0]),
        "GREATER_THAN": lambda: column_value > operands[0],
        "LESS_THAN": lambda: column_value < operands[0],
        "BETWEEN": lambda: operands[0] <= column_value <= operands[1],
    }
    return (
        predicates[operator]() if operator in predicates else column_value in operands
    )


def collect_deal_tags(spark, rules, products, dialect):
    tagged_df = RuleBook.of(make_df(spark, "deal_rules", rules)).tag(
        make_df(spark, "products", products), dialect
    )
    return sorted(tagged_df.select("product_base_id", "deal_name").collect())


def assert_tags_match_reference(spark, conditions, products, dialect):
    rules = [rule(repr(condition), 1, *condition) for condition in conditions]
    expected = [
        (row["product_base_id"], repr((column, operator, value)))
        for row in products
        for column, operator, value in conditions
        if evaluate_condition(row[column], operator, value, dialect)
    ]
    assert collect_deal_tags(spark, rules, products, dialect) == sorted(expected)


@pytest.mark.parametrize("dialect", Dialect)
def test_text_operators(spark, dialect):
    operators = ["EQUALS", "IN", "CONTAINS", "STARTS_WITH", "ENDS_WITH"]
    conditions = list(
        itertools.product(["brand"], operators, [*TEXT_VALUES, " soap , ÉLQO"])
    )
    products = [
        product(product_id, brand=text)
        for product_id, text in enumerate([None, *TEXT_VALUES])
    ]
    assert_tags_match_reference(spark, conditions, products, dialect)


def test_numeric_operators(spark):
    columns = ["price", "quantity", "product_rating"]
    conditions = list(
        itertools.product(
            columns, ["EQUALS", "GREATER_THAN", "LESS_THAN"], NUMERIC_STRINGS
        )
    )
    conditions += itertools.product(
        columns, ["IN", "BETWEEN"], map(",".join, itertools.pairwise(NUMERIC_STRINGS))
    )
    rows = [("-1", -1, None), ("0", 0, 0.0), ("4.3", 4, 4.3), ("10", 10, 10.0)]
    rows.append(("9999999999999999.99", 2**63 - 1, 4.29))
    products = [
        product(product_id, price=price, quantity=quantity, product_rating=rating)
        for product_id, (price, quantity, rating) in enumerate(rows)
    ]
    assert_tags_match_reference(spark, conditions, products, Dialect.BATCH)


def test_deal_names_can_be_arbitrary_strings(spark):
    rules = [rule(name, 1, "price", "EQUALS", "10") for name in TEXT_VALUES]
    assert collect_deal_tags(spark, rules, [product(1)], Dialect.RECORD) == [
        (1, name) for name in sorted(TEXT_VALUES)
    ]


def test_only_batch_dialect_skips_unknown_operators(spark):
    rules = [
        rule("Mixed", 1, "price", "EQUALS", "10"),
        rule("Mixed", 2, "price", "ABOUT", "99"),
        rule("Draft", 1, "price", "ABOUT", "10"),
    ]
    assert collect_deal_tags(spark, rules, [product(1)], Dialect.BATCH) == [
        (1, "Mixed")
    ]
    assert collect_deal_tags(spark, rules, [product(1)], Dialect.RECORD) == []


def test_compiles_thousands_of_conditions(spark):
    rules = [
        rule(f"Brand {index}", 1, "brand", "CONTAINS", f"<{index}>")
        for index in range(1000)
    ]
    rules += [
        rule("Long", index, "price", "GREATER_THAN", f"-{index}")
        for index in range(1000)
    ]
    assert collect_deal_tags(
        spark, rules, [product(1, brand="<17>")], Dialect.BATCH
    ) == [(1, "Brand 17"), (1, "Long")]


def test_validation_reports_first_error_per_condition(spark, tmp_path):
    expected_errors = {
        ("Brand", "LIKE", None): "unknown_operator",
        ("Brand", "EQUALS", None): "unknown_column",
        ("price", "CONTAINS", None): "null_value",
        ("price", "CONTAINS", "x"): "wrong_type",
        ("brand", "BETWEEN", "x"): "wrong_type",
        ("price", "BETWEEN", "1,2,3"): "bad_value",
        ("price", "IN", "1,"): "bad_value",
        ("price", "EQUALS", "1,000"): "bad_value",
        (" price\t", " between ", " 9 , 1e0"): None,
    }
    rules = [
        rule("Deal", seq, *condition) for seq, condition in enumerate(expected_errors)
    ]
    results = (
        rule_validation(spark, write_inputs(tmp_path, deal_rules=rules))
        .orderBy("seq")
        .collect()
    )
    assert [row.fault for row in results] == list(expected_errors.values())


def build_xlsx(sheets):
    """Return the bytes of an .xlsx file. Each sheet is a list of rows, or raw XML to simulate corruption."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_xmlns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    shared_strings = []
    sheet_entries = ""
    relationships = ""
    buffer = io.BytesIO()

    def render_cell(cell_ref, value):
        if not isinstance(value, str):
            return (
                f'<c r="{cell_ref}"/>'
                if value is None
                else f'<c r="{cell_ref}"><v>{value}</v></c>'
            )
        if cell_ref.startswith("B"):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        shared_strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number, values):
        cells = "".join(
            render_cell(f"{letter}{row_number}", value)
            for letter, value in zip("ABCD", values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    with zipfile.ZipFile(buffer, "w") as archive:
        for index, (name, rows) in enumerate(sheets.items()):
            sheet_entries += f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="rId{index}"/>'
            relationships += f'<Relationship Id="rId{index}" Target="{"/xl/" * (index % 2)}worksheets/{index}.xml"/>'
            body = (
                rows
                if isinstance(rows, str)
                else "".join(itertools.starmap(render_row, enumerate(rows, start=1)))
            )
            sheet_xml = (
                f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"
            )
            archive.writestr(f"xl/worksheets/{index}.xml", sheet_xml)
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {main_xmlns} {rels_xmlns}><sheets>{sheet_entries}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
        )
    return buffer.getvalue()


SHEETS = {
    "Sữa & soap": [
        ["column_name", "operator", "value", "logical_operator"],
        ["brand", "CONTAINS", "quen", "OR"],
        [None, None, None, None],
        ["price", "GREATER_THAN", 9.5],
    ],
    "Corrupted": "<row",
    "Empty": [],
    "Reordered": [["value", "column_name", "operator"], [3, "quantity", "EQUALS"]],
}


def test_workbook_reader_logs_and_skips_corrupted_sheet(caplog):
    assert list(read_workbook_rows(build_xlsx(SHEETS))) == [
        ("Sữa & soap", 1, "brand", "CONTAINS", "quen", "OR"),
        ("Sữa & soap", 2, None, None, None, None),
        ("Sữa & soap", 3, "price", "GREATER_THAN", "9.5", None),
        ("Reordered", 1, "quantity", "EQUALS", "3", None),
    ]
    assert "Corrupted" in caplog.text


def test_workbook_overrides_rule_table(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, products=[product(1), product(2, price=9, quantity=3)]
    )
    (tmp_path / "deal_rules.xlsx").write_bytes(build_xlsx(SHEETS))
    tagged_df = tag_deals_batch(spark, data_dir).select("product_base_id", "deal_name")
    assert sorted(tagged_df.collect()) == [(1, "Sữa & soap"), (2, "Reordered")]
