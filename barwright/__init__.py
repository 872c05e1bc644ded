"""barwright: market price bars as Spark DataFrame operators.

Every operator is a ``DataFrame -> DataFrame`` function over long tables
that hold all instruments at once (``instrument`` and ``epoch`` are ordinary
columns), so they chain with ``DataFrame.transform`` and let Catalyst plan
the whole job.  Jobs in :mod:`barwright.plans` read the raw tables from a
folder, run the operators and write the keyed result tables.
"""

__version__ = "0.1.0"
