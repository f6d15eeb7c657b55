"""The trial balance over account trees with loops, unknown parents and long chains."""

import datetime as dt
from decimal import Decimal

from tillbook.operators import hierarchy, ledger
from tests.builders import table

FROM, TO = dt.date(2024, 7, 8), dt.date(2025, 7, 7)


def account(name, parent=None, is_group=False):
    return {"name": name, "parent_account": parent, "is_group": is_group, "company": "S",
            "root_type": "Asset"}


def posting(number, name, debit, credit=0, day=FROM, cancelled=False):
    return {"name": f"GL-{number}", "company": "S", "account": name, "posting_date": day,
            "debit": Decimal(debit), "credit": Decimal(credit), "is_cancelled": cancelled}


def balances(spark, accounts, postings):
    rows = ledger.trial_balance(table(spark, "accounts", accounts),
                                table(spark, "gl_entries", postings), FROM, TO).collect()
    assert len(rows) == len(accounts)
    return {r["account"]: tuple(int(r[c]) for c in ("opening", "debit", "credit", "closing")) for r in rows}


def test_groups_sum_every_account_below_once(spark):
    accounts = [account("Top", is_group=True), account("Mid", "Top", True), account("Cash", "Mid"),
                account("Till", "Cash"), account("Bank", "Top"), account("Lost", "No such group"),
                account("Empty", "Top", True)]
    day = dt.timedelta(days=1)
    postings = [posting(1, "Cash", 5, day=FROM - day), posting(2, "Cash", 7, 2), posting(3, "Till", 0, 4, TO),
                posting(4, "Bank", 10, day=TO + day), posting(5, "Lost", 3), posting(6, "Mid", 100),
                posting(7, "Cash", 50, cancelled=True), posting(8, "Unknown", 9)]
    found = balances(spark, accounts, postings)
    assert found["Cash"] == (5, 7, 2, 10) and found["Till"] == (0, 0, 4, -4)
    assert found["Top"] == found["Mid"] == (5, 7, 6, 6)
    assert found["Lost"] == (0, 3, 0, 3) and found["Bank"] == found["Empty"] == (0, 0, 0, 0)


def test_a_loop_of_groups_counts_each_account_once(spark):
    accounts = [account("A", "C", True), account("B", "A", True), account("C", "B", True),
                account("Self", "Self", True), account("x", "A"), account("y", "C"), account("z", "Self")]
    found = balances(spark, accounts, [posting(1, "x", 1), posting(2, "y", 10), posting(3, "z", 100)])
    assert {found[g][1] for g in "ABC"} == {11} and found["Self"][1] == 100


def test_a_chain_of_hundreds_of_groups(spark):
    chain = [(f"G{i}", f"G{i - 1}" if i else None) for i in range(300)]
    pairs = hierarchy.ancestors(spark.createDataFrame(chain, "name string, parent string"), "name", "parent")
    assert pairs.count() == 300 * 299 // 2
    assert pairs.where("name = 'G299'").count() == 299


def test_no_accounts(spark):
    assert balances(spark, [], [posting(1, "x", 1)]) == {}
