"""starmart: a Spark-native loader and reporting layer for an ERP sales star schema.

The package turns raw ERP extracts (invoices, credit notes, masters), a daily
USD->CRC rate file and monthly USD sales summaries into a star schema
(calendar, customer, product, salesperson, warehouse, country and currency
dimensions plus one sales fact table) and answers reporting questions over it.

Layout:

* ``functions`` -- column expressions (key normalisation, dates, money).
* ``sources``   -- readers for the ERP tables, rate files, workbooks, JSON months, JDBC.
* ``operators`` -- DataFrame -> DataFrame building blocks (netting, matching,
  dimensions, facts, currency conversion, data-quality checks).
* ``plans``     -- end-to-end jobs and reports that take a folder of input
  tables and return a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental loads.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
