"""Pure-Python reference implementations that compute each job's expected output from the input rows.

Each reference function is named after its job, takes a ``ReferenceDataset`` and yields the expected
rows. The implementations share no code with the library or its SQL statements.
"""

from rainledger.jobs import JOBS
from tests.plain import archive, climate, history, models, space

REFERENCE_JOBS = {
    name: getattr(module, name)
    for module in (archive, climate, history, models, space)
    for name in JOBS
    if hasattr(module, name)
}
