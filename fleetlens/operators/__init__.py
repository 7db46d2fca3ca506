"""DataFrame -> DataFrame operators, parameterised by column names.

Operators never bind to a particular table; jobs in ``fleetlens.plans`` do.
They chain with ``DataFrame.transform``.
"""
