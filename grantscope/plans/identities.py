"""People behind inventor ids: ids of one name that work with the same people or companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators.components import smallest_reachable
from grantscope.plans.tables import Tables
from grantscope.plans.wording import name_key


def _namesakes(t: Tables) -> DataFrame:
    """Inventors who share their name with another id; only they can be someone else too."""
    named = (t.inventors.where(F.col("full_name").isNotNull())
             .select("inventor_id", name_key("full_name").alias("name")).checkpoint())
    shared = named.groupBy("name").agg(F.count(F.lit(1)).alias("ids")).where("ids > 1").select("name")
    return named.join(shared, "name", "left_semi")


def inventor_identities(t: Tables) -> DataFrame:
    """Every inventor id with the person it belongs to, and that person's ids and patents.

    Two ids are one person if their names are equal without case, accents and
    trailing spaces and both have patents with the same third inventor or the
    same company; ids linked through others are one person too.  A person is
    named by the smallest of the ids.

    Ids are linked to the smallest one of the same name and contact, never to
    each other, so a common name costs no more than its ids.
    """
    links = t.patent_inventors.select("patent_id", "inventor_id").checkpoint()
    theirs = links.join(_namesakes(t), "inventor_id")
    colleagues = links.select("patent_id", F.col("inventor_id").alias("contact"), F.lit("inventor").alias("kind"))
    companies = t.patent_companies.select("patent_id", F.col("company_id").alias("contact"), F.lit("company").alias("kind"))
    met = (theirs.join(colleagues.union(companies), "patent_id")
           .where("kind = 'company' OR contact != inventor_id")
           .select("name", "kind", "contact", "inventor_id").distinct().checkpoint())
    lowest = met.groupBy("name", "kind", "contact").agg(F.min("inventor_id").alias("b"))
    same = smallest_reachable(met.join(lowest, ["name", "kind", "contact"]).select(F.col("inventor_id").alias("a"), "b"))
    person = F.coalesce("first", "inventor_id").alias("person_id")
    people = (t.inventors.select("inventor_id").join(same.withColumnRenamed("node", "inventor_id"), "inventor_id", "left")
              .select("inventor_id", person))
    ids = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("id_count"))
    patents = (links.join(people, "inventor_id").select("person_id", "patent_id").distinct()
               .groupBy("person_id").agg(F.count(F.lit(1)).alias("patent_count")))
    return people.join(ids, "person_id").join(patents, "person_id", "left").select(
        "inventor_id", "person_id", "id_count", F.coalesce("patent_count", F.lit(0)).alias("patent_count"))
