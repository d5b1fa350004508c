"""libreta: Spark-native books for spreadsheet-kept micro-businesses.

Tattoo, fine-art and makeup studios keep their sales, expenses and owner
withdrawals in spreadsheet workbooks. Daily extracts land every version of
every sheet row as text. This package turns those extracts into typed
staging models, a sales ledger and a cash-outflow ledger, checks their
quality, and builds the business marts (monthly P&L, client dimension,
loyalty and churn, acquisition channels, ad return, seasonality) as plain
DataFrame transformations that Catalyst plans and Spark distributes.

Subpackages:

* ``functions`` -- column expressions that parse and normalise sheet text.
* ``sources``   -- readers for landed tabs and sheet grids, lake writers.
* ``operators`` -- reusable DataFrame operators (current version, union,
  interval crediting, runs, connected components, quality checks).
* ``plans``     -- the named models and reports, one function per query.
* ``streaming`` -- Structured Streaming jobs that keep ledgers current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
