"""One country's insurance patients with their claims.

From the notes' sketch: patients of one country (matched in any letter
case), each with one row per claim and one row for a patient with none, and
an address composed of street, city and pincode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dash_joined
from ..operators.joins import left_join_many


def patient_claims(patient: DataFrame, claims: DataFrame, country_name: str) -> DataFrame:
    """``(patientid, patientname, address, claimsamt, claimsstatus)``.

    ``patient`` has ``id, pid, name, street, city, pincode, country``;
    ``claims`` has ``pid, amt, status`` and no key.  The address is NULL when
    any part is.
    """
    chosen = patient.where(F.upper("country") == F.upper(F.lit(country_name)))
    joined = left_join_many(chosen, claims.select("pid", "amt", "status"), "pid")
    return joined.select(
        F.col("id").alias("patientid"),
        F.col("name").alias("patientname"),
        dash_joined("street", "city", "pincode").alias("address"),
        F.col("amt").alias("claimsamt"),
        F.col("status").alias("claimsstatus"),
    )
