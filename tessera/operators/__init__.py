"""Reusable DataFrame -> DataFrame operators: quality checks and contracts
(``quality``), band joins (``ranges``), ledger windows (``ledger``),
change windows, watermarks and upserts (``incremental``), balanced
order-based operators (``ordered``) and PII tags and masking (``tags``)."""
