"""Jobs over a warehouse folder: each reads its tables, computes and returns (or writes) a DataFrame.

``sql/`` holds, for many reports, a plain SQL statement of the same result
(see ``netmeter.statements``).
"""

from netmeter.statements import sql_statement, sql_statement_names

__all__ = ["sql_statement", "sql_statement_names"]
