"""Column expressions: each maps columns to a column and runs inside Spark's codegen.

Submodules: ``text`` (names, addresses, phones, ZIPs), ``dates`` (day keys,
calendar dates, instants), ``money`` (decimal money rules), ``validate``
(checks of typed request parameters) and ``lines`` (printable lines).
"""
