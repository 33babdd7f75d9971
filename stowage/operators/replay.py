"""Apply a log of change calls to the inventory, as if one call ran at a time in seq order.

The result is the same as a one-at-a-time loop, but the work is set-based:

1. **Argument checks.**  A call whose own arguments are null or out of range
   is BAD_PARAMS and changes nothing.
2. **Entity timelines.**  Whether a photo, disk or module exists just before a
   call depends only on the earlier adds and deletes of that key: a valid add
   always leaves the key present and a valid delete always leaves it absent,
   so the state before a call is the kind of the last such call (an as-of
   lookup).  ``add_disk_and_photo`` couples a disk key with a photo key, so such
   calls are settled first, along their chains of clashes (``pair_inserts``).
3. **Attachments.**  With the timelines known, a pair (module, disk) is attached
   just before a call iff its last attach/detach was an attach that happened
   after both entities' current versions began.  This is again an as-of lookup.
4. **Placements.**  The same holds for (photo, disk) pairs, except that a
   placement also needs room.  Room can run out only on a disk whose starting
   free space doesn't cover every placement requested on it; ``capacity`` finds
   the placements refused there.  All others follow the as-of rule, and free
   space is a running total.

Every stage is a join, an aggregate or a bucketed window (``scan``), so a hot
key such as a shared archive disk is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage import schema as S
from stowage.functions.checks import argument_reason
from stowage.operators.capacity import refused_placements
from stowage.operators.integrity import distinct_calls
from stowage.operators.pair_inserts import settle_pair_inserts
from stowage.operators.scan import DEFAULT_BUCKET_WIDTH, asof_join, crowded_keys, order_bucket, prefix_sum
from stowage.session import checkpoint_root, materialize
from stowage.sources.tables import Inventory

INIT_VERSION = -2   # order of the snapshot's entity rows
INIT_LINK = -1      # order of the snapshot's link rows

Crowded = Callable[[str], Column]  # for an id column: whether the id has many rows (``scan.crowded_keys``)


@dataclass(frozen=True)
class ReplayResult:
    """What the calls did.

    ``outcomes`` has one row per seq and ``inventory`` the tables after the last
    call.  ``timeline`` (ent, key, seq, present, attributes) has every entity row
    of the snapshot and every change of an entity; ``free_space`` (disk_id, seq,
    free_after) every call that may have changed a disk's room; ``disk_versions``
    one row per unbroken stay of a disk.  ``placements`` (photo_id, disk_id, seq,
    call) has every copy of a photo that a call placed or took away, and
    ``attachments`` (ram_id, disk_id, seq) every module attached or detached.
    """

    outcomes: DataFrame
    inventory: Inventory
    timeline: DataFrame
    free_space: DataFrame
    disk_versions: DataFrame
    placements: DataFrame
    attachments: DataFrame


# ---------------------------------------------------------------------------
# 1. calls with their arguments pulled out of the structs


def prepare_calls(log: DataFrame) -> DataFrame:
    """One row per seq with the ids and attributes each call uses, and its argument reason."""
    c = F.col("call")
    takes_struct_disk = c.isin(S.ADD_DISK, S.ADD_DISK_AND_PHOTO)
    return distinct_calls(log).select(
        "seq", "call", "requested_at",
        F.col("photo.photo_id").alias("p_id"),
        F.when(takes_struct_disk, F.col("disk.disk_id")).otherwise(F.col("disk_id")).alias("d_id"),
        F.when(c == S.ADD_RAM, F.col("ram.ram_id")).otherwise(F.col("ram_id")).alias("r_id"),
        F.col("photo.description").alias("p_description"),
        F.col("photo.disk_size_needed").alias("p_size"),
        F.col("disk.manufacturing_company").alias("d_company"),
        F.col("disk.speed").alias("d_speed"),
        F.col("disk.free_space").alias("d_free"),
        F.col("disk.cost_per_byte").alias("d_cost"),
        F.col("ram.size").alias("r_size"),
        F.col("ram.company").alias("r_company"),
        argument_reason().alias("reason"),
    )


# ---------------------------------------------------------------------------
# 2. entity timelines

_ENTITY = {
    S.PHOTO: dict(key="p_id", table_key="photo_id", add=S.ADD_PHOTO, delete=S.DELETE_PHOTO,
                  attrs={"description": "p_description", "disk_size_needed": "p_size"}),
    S.DISK: dict(key="d_id", table_key="disk_id", add=S.ADD_DISK, delete=S.DELETE_DISK,
                 attrs={"manufacturing_company": "d_company", "speed": "d_speed",
                        "free_space": "d_free", "cost_per_byte": "d_cost"}),
    S.RAM: dict(key="r_id", table_key="ram_id", add=S.ADD_RAM, delete=S.DELETE_RAM,
                attrs={"size": "r_size", "company": "r_company"}),
}


def _entity_events(valid: DataFrame, table: DataFrame, entity: str) -> DataFrame:
    """(key, seq, op, attrs...) with op 'add', 'del' or 'pair' (add_disk_and_photo)."""
    spec = _ENTITY[entity]
    attrs = list(spec["attrs"])
    init = table.select(F.col(spec["table_key"]).alias("key"), F.lit(INIT_VERSION).cast("bigint").alias("seq"),
                        F.lit("add").alias("op"), *[F.col(a) for a in attrs])
    op = (F.when(F.col("call") == spec["add"], F.lit("add"))
          .when(F.col("call") == spec["delete"], F.lit("del")))
    if entity in (S.PHOTO, S.DISK):
        op = op.when(F.col("call") == S.ADD_DISK_AND_PHOTO, F.lit("pair"))
    calls = (valid.withColumn("op", op).where(F.col("op").isNotNull())
             .select(F.col(spec["key"]).alias("key"), "seq", "op",
                     *[F.col(src).alias(a) for a, src in spec["attrs"].items()]))
    return init.unionByName(calls)


def _effective(events: DataFrame, pair_ok: DataFrame) -> DataFrame:
    """The events without the pair calls that failed.

    Only pair calls are looked up by seq: all rows of the snapshot share one seq,
    and a join on it would bring them together in one task.
    """
    succeeded = events.where(F.col("op") == "pair").join(pair_ok.where("pair_ok"), "seq", "left_semi")
    return events.where(F.col("op") != "pair").unionByName(succeeded)


def _entity_outcomes(events: DataFrame, pair_ok: DataFrame, bucket_width: int, crowded: Crowded) -> tuple[DataFrame, DataFrame]:
    """Statuses of add/delete calls and the timeline of state changes of one entity.

    Returns (statuses (seq, status), timeline (key, seq, present, attrs...)),
    where the timeline holds the snapshot rows and every call that changed
    the key's state.
    """
    keys = ["ent", "key"] if "ent" in events.columns else ["key"]
    attrs = [c for c in events.columns if c not in ("key", "seq", "op", "ent")]
    effective = _effective(events, pair_ok)
    setters = effective.select(*keys, "seq", (F.col("op") != "del").alias("present"))
    probes = effective.where(F.col("seq") > INIT_VERSION)
    looked = asof_join(probes, setters, keys, ["present"], "prior_", bucket_width=bucket_width, crowded=crowded("key"))
    prior = F.coalesce(F.col("prior_present"), F.lit(False))
    status = (F.when(F.col("op") == "pair", F.lit(S.OK))
              .when(F.col("op") == "add", F.when(prior, F.lit(S.ALREADY_EXISTS)).otherwise(F.lit(S.OK)))
              .otherwise(F.when(prior, F.lit(S.OK)).otherwise(F.lit(S.NOT_EXISTS))))
    judged = looked.withColumn("status", status).transform(materialize)
    changes = judged.where(F.col("status") == S.OK).select(
        *keys, "seq", (F.col("op") != "del").alias("present"), *attrs)
    init = events.where(F.col("seq") == INIT_VERSION).select(*keys, "seq", F.lit(True).alias("present"), *attrs)
    return judged.where(F.col("op") != "pair").select("seq", "status"), init.unionByName(changes)


def _state_at(probes: DataFrame, timeline: DataFrame, key: str, prefix: str, attrs: list[str],
              bucket_width: int, crowded: Crowded) -> DataFrame:
    """Add ``<prefix>present``, ``<prefix>epoch`` (start of the state) and attributes just before ``seq``."""
    tl = timeline.withColumnRenamed("key", key).withColumn("epoch", F.col("seq"))
    out = asof_join(probes, tl.withColumnRenamed("seq", "_tseq"), [key], ["present", "epoch", *attrs], prefix,
                    setter_order="_tseq", bucket_width=bucket_width, crowded=crowded(key))
    return out.withColumn(prefix + "present", F.coalesce(F.col(prefix + "present"), F.lit(False)))


# ---------------------------------------------------------------------------
# 3./4. link state machines

def _stored_pairs(calls: DataFrame, held: DataFrame, ent: str) -> DataFrame:
    """Every pair once: whether the snapshot links it (``held``) and whether a call names it (``called``)."""
    pairs = calls.select(ent, "disk_id", F.lit(False).alias("held"), F.lit(True).alias("called")).unionByName(
        held.select(ent, "disk_id", F.lit(True).alias("held"), F.lit(False).alias("called")))
    return pairs.groupBy(ent, "disk_id").agg(F.max("held").alias("held"), F.max("called").alias("called")).transform(materialize)


def _held_links(pairs: DataFrame, ent: str) -> DataFrame:
    """The snapshot's links among ``pairs``, as made before the first call."""
    return pairs.where("held").select(ent, "disk_id", F.lit(INIT_LINK).cast("bigint").alias("seq"), F.lit(True).alias("linked"))


def _pair_state(probes: DataFrame, pair_setters: DataFrame, ent: str, bucket_width: int, crowded: Crowded) -> DataFrame:
    """Add ``linked``: the pair's last set before ``seq`` was a link made after both current epochs.

    ``probes`` carry ent, disk_id, ``seq``, e_present, e_epoch, d_present, d_epoch,
    held and called.  A pair that no call names is as the snapshot has it.
    """
    looked = asof_join(probes.where("called"), pair_setters.withColumnRenamed("seq", "_lseq"), [ent, "disk_id"],
                       ["linked", "_lseq"], "l_", setter_order="_lseq", bucket_width=bucket_width,
                       crowded=crowded(ent))
    looked = looked.unionByName(probes.where("not called").withColumns(
        {"l_linked": F.col("held"), "l__lseq": F.lit(INIT_LINK).cast("bigint")}))
    linked = (F.col("e_present") & F.col("d_present") & F.coalesce(F.col("l_linked"), F.lit(False))
              & (F.col("l__lseq") > F.col("e_epoch")) & (F.col("l__lseq") > F.col("d_epoch")))
    return looked.withColumn("linked", F.coalesce(linked, F.lit(False))).drop("l_linked", "l__lseq", "held", "called")


def _link_probes(calls: DataFrame, pairs: DataFrame, ent: str, del_entities: DataFrame, del_disks: DataFrame,
                 e_tl: DataFrame, d_tl: DataFrame, attrs: list[str], bucket_width: int, crowded: Crowded) -> DataFrame:
    """All questions about one link table's pairs, with the state of both entities at that time.

    tag 'call': the link calls themselves; 'deleted' and 'disk_deleted': the
    pairs that a deleted entity or disk could be in, probed at the delete.  A
    deleted disk's state is looked up once and then given to its pairs.
    """
    asked = calls.withColumns({"tag": F.lit("call"), "held": F.lit(False), "called": F.lit(True)}).unionByName(
        del_entities.join(pairs, ent).withColumn("tag", F.lit("deleted")), allowMissingColumns=True)
    asked = _state_at(asked, d_tl, "disk_id", "d_", [], bucket_width, crowded)
    ended = (_state_at(del_disks, d_tl, "disk_id", "d_", [], bucket_width, crowded)
             .join(pairs, "disk_id").withColumn("tag", F.lit("disk_deleted")))
    return _state_at(asked.unionByName(ended, allowMissingColumns=True), e_tl, ent, "e_", attrs,
                     bucket_width, crowded)


def _refused(pl: DataFrame, versions: DataFrame, held: DataFrame, photos: DataFrame, bucket_width: int,
             crowded: Crowded) -> DataFrame:
    """``seq`` of the placements for which a disk has no room.

    ``pl`` has all placement calls and deletes with the state of photo and disk,
    and ``held`` the copies of the snapshot, whose photos are in ``photos``.
    """
    stay = ["disk_id", "d_epoch"]
    event = (F.when(F.col("tag") == "deleted", "refund").when(F.col("tag") != "call", None)
             .when(F.col("call") == S.ADD_PHOTO_TO_DISK, "place").otherwise("remove"))
    events = pl.where(F.col("e_present") & F.col("d_present")).select(
        *stay, "seq", "photo_id", "size", event.alias("event"), F.greatest("e_epoch", "d_epoch").alias("since"))
    demand = events.where("event = 'place'").groupBy(*stay).agg(F.sum("size").alias("demand"))
    short = versions.join(demand, stay).where("demand > f0").select(*stay, "f0").transform(materialize)
    held = held.join(short.where(F.col("d_epoch") == INIT_VERSION), "disk_id").join(photos, "photo_id").select(
                       "disk_id", "d_epoch", "f0", F.lit(INIT_LINK).cast("bigint").alias("seq"),
                       "photo_id", F.col("disk_size_needed").cast("bigint").alias("size"), F.lit("held").alias("event"),
                       F.lit(INIT_VERSION).cast("bigint").alias("since"))
    return refused_placements(events.where("event is not null").join(short, stay).unionByName(held), bucket_width,
                              crowded=crowded("photo_id"))


def _current(timeline: DataFrame, key: str, epoch: str) -> DataFrame:
    """The keys present after the last call and when their current versions began."""
    return (timeline.groupBy("key").agg(F.max("seq").alias(epoch), F.max_by("present", "seq").alias("_present"))
            .where("_present").select(F.col("key").alias(key), epoch))


def _final_links(held: DataFrame, changes: DataFrame, ent: str) -> DataFrame:
    """The pairs that are linked after their last change."""
    return (held.unionByName(changes.select(*held.columns)).groupBy(ent, "disk_id").agg(F.max_by("linked", "seq").alias("linked"))
            .where("linked").select(ent, "disk_id"))


def replay(inv: Inventory, log: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> ReplayResult:
    """Apply every call of ``log`` once, in ascending seq, to the clean inventory ``inv``.

    Outcomes: seq, call, requested_at, status, n_copies (delete_photo),
    n_placements and n_attachments (delete_disk; n_attachments also for
    delete_ram) and free_space_after (placement calls; null when the disk is
    absent).
    """
    spark = log.sparkSession
    checkpoint_root(spark)
    calls = prepare_calls(log).transform(materialize)
    valid = calls.where(F.col("reason").isNull())
    # The call kinds present (at most eleven values) decide which stages can change anything.
    kinds = {r[0] for r in valid.select("call").distinct().collect()}
    touches_attachments = bool(kinds & {S.ADD_RAM_TO_DISK, S.REMOVE_RAM_FROM_DISK, S.DELETE_RAM, S.DELETE_DISK})
    touches_placements = bool(kinds & {S.ADD_PHOTO_TO_DISK, S.REMOVE_PHOTO_FROM_DISK, S.DELETE_PHOTO,
                                       S.DELETE_DISK})

    named = [calls.select("p_id", "d_id", "r_id")]
    if touches_attachments:
        att_calls = (valid.where(F.col("call").isin(S.ADD_RAM_TO_DISK, S.REMOVE_RAM_FROM_DISK))
                     .select("seq", "call", F.col("r_id").alias("ram_id"), F.col("d_id").alias("disk_id")))
        att_pairs = _stored_pairs(att_calls, inv.ram_on_disk, "ram_id")
        named.append(att_pairs.select("ram_id", "disk_id"))
    if touches_placements:
        # A malformed call changes nothing but still reports its disk's free space, so it
        # takes part with a photo id that no photo has.
        photo_id = F.when(F.col("reason").isNull(), F.col("p_id")).otherwise(-F.col("seq"))
        pl_calls = (calls.where(F.col("call").isin(S.ADD_PHOTO_TO_DISK, S.REMOVE_PHOTO_FROM_DISK)
                                & (F.col("reason").isNull() | F.col("d_id").isNotNull()))
                    .select("seq", "call", photo_id.alias("photo_id"), F.col("d_id").alias("disk_id")))
        place_pairs = _stored_pairs(pl_calls, inv.photo_on_disk, "photo_id")
        named.append(place_pairs.select("photo_id", "disk_id"))
    ids = reduce(DataFrame.unionAll, [df.select(F.explode(F.array(*df.columns)).alias("id")) for df in named])
    crowded = crowded_keys(ids, bucket_width)

    # -- entities: one as-of pass over all three key spaces
    photo_ev = _entity_events(valid, inv.photo, S.PHOTO)
    disk_ev = _entity_events(valid, inv.disk, S.DISK)
    ram_ev = _entity_events(valid, inv.ram, S.RAM)
    if S.ADD_DISK_AND_PHOTO in kinds:
        pair_ok = settle_pair_inserts(*(ev.select("key", "seq", "op") for ev in (photo_ev, disk_ev)), bucket_width, crowded("key"))
    else:
        pair_ok = spark.createDataFrame([], "seq bigint, pair_ok boolean")
    all_ev = (photo_ev.withColumn("ent", F.lit(S.PHOTO))
              .unionByName(disk_ev.withColumn("ent", F.lit(S.DISK)), allowMissingColumns=True)
              .unionByName(ram_ev.withColumn("ent", F.lit(S.RAM)), allowMissingColumns=True))
    ent_status, ent_tl = _entity_outcomes(all_ev, pair_ok, bucket_width, crowded)
    p_tl, d_tl, r_tl = (ent_tl.where(F.col("ent") == e).drop("ent") for e in (S.PHOTO, S.DISK, S.RAM))

    def ok_deletes(call: str, id_col: str, out_col: str) -> DataFrame:
        return (ent_status.where(F.col("status") == S.OK).join(valid.select("seq", "call", id_col), "seq")
                .where(F.col("call") == call).select("seq", F.col(id_col).alias(out_col)))

    del_photos = ok_deletes(S.DELETE_PHOTO, "p_id", "photo_id")
    del_disks = ok_deletes(S.DELETE_DISK, "d_id", "disk_id")
    del_rams = ok_deletes(S.DELETE_RAM, "r_id", "ram_id")

    if touches_attachments:
        # -- attachments
        att = _link_probes(att_calls, att_pairs, "ram_id", del_rams, del_disks, r_tl, d_tl, [],
                           bucket_width, crowded).transform(materialize)
        att_setters = (
            att.where((F.col("tag") == "call")
                      & ((F.col("call") == S.REMOVE_RAM_FROM_DISK) | (F.col("e_present") & F.col("d_present"))))
            .select("ram_id", "disk_id", "seq", (F.col("call") == S.ADD_RAM_TO_DISK).alias("linked"))
            .unionByName(_held_links(att_pairs.where("called"), "ram_id"))
        )
        att = _pair_state(att, att_setters, "ram_id", bucket_width, crowded).transform(materialize)
        att_status = att.where(F.col("tag") == "call").select(
            "seq", F.when(F.col("call") == S.ADD_RAM_TO_DISK,
                          F.when(~(F.col("e_present") & F.col("d_present")), S.NOT_EXISTS)
                          .when(F.col("linked"), S.ALREADY_EXISTS).otherwise(S.OK))
            .otherwise(F.when(F.col("linked"), S.OK).otherwise(S.NOT_EXISTS)).alias("status"))
        attached = att.where(F.col("linked") != ((F.col("tag") == "call") & (F.col("call") == S.ADD_RAM_TO_DISK)))
        attachments = attached.where(F.col("linked") | F.col("e_present") & F.col("d_present")).select(
            "ram_id", "disk_id", "seq", (~F.col("linked")).alias("linked"))
        att_counts = (att.where(F.col("tag").isin("disk_deleted", "deleted") & F.col("linked"))
                      .groupBy("seq").agg(F.count(F.lit(1)).alias("n_attachments")))

        final_attached = _final_links(_held_links(att_pairs, "ram_id"), attachments, "ram_id")
        attachments = attachments.drop("linked")
    else:
        att_status = spark.createDataFrame([], "seq bigint, status string")
        att_counts = spark.createDataFrame([], "seq bigint, n_attachments bigint")
        attachments = spark.createDataFrame([], "ram_id bigint, disk_id bigint, seq bigint")
        final_attached = inv.ram_on_disk.select("ram_id", "disk_id")

    if touches_placements:
        # -- placements
        pl = _link_probes(pl_calls, place_pairs, "photo_id", del_photos, del_disks, p_tl, d_tl,
                          ["disk_size_needed"], bucket_width, crowded)
        pl = pl.withColumn("size", F.col("e_disk_size_needed").cast("bigint")).transform(materialize)
        is_call, adds = F.col("tag") == "call", F.col("call") == S.ADD_PHOTO_TO_DISK
        both_present = F.col("e_present") & F.col("d_present")
        versions = d_tl.where("present").select(F.col("key").alias("disk_id"), F.col("seq").alias("d_epoch"),
                                                F.col("free_space").cast("bigint").alias("f0"))
        refused = _refused(pl, versions, place_pairs.where("held").select("photo_id", "disk_id"), inv.photo, bucket_width, crowded)
        # Only calls are looked up by seq: all copies on a deleted disk share one.
        pl = (pl.where(is_call).join(refused.withColumn("refused", F.lit(True)), "seq", "left")
              .withColumn("refused", F.coalesce("refused", F.lit(False))).transform(materialize)
              .unionByName(pl.where(~is_call).withColumn("refused", F.lit(False))))
        place_setters = (
            pl.where(is_call & ~F.col("refused") & (~adds | both_present))
            .select("photo_id", "disk_id", "seq", adds.alias("linked"))
            .unionByName(_held_links(place_pairs.where("called"), "photo_id"))
        )
        pl = _pair_state(pl, place_setters, "photo_id", bucket_width, crowded).transform(materialize)

        pl_calls = pl.where(is_call).withColumn("status", (
            F.when(adds, F.when(~both_present, S.NOT_EXISTS).when(F.col("linked"), S.ALREADY_EXISTS)
                   .when(F.col("refused"), S.BAD_PARAMS).otherwise(S.OK))
            .otherwise(F.when(F.col("linked"), S.OK).otherwise(S.NOT_EXISTS))))
        delta = F.when(F.col("status") != S.OK, F.lit(0)).when(adds, -F.col("size")).otherwise(F.col("size"))
        deltas = (pl_calls.where("d_present").select("disk_id", "d_epoch", "seq", delta.alias("delta"))
                  .unionByName(pl.where((F.col("tag") == "deleted") & F.col("linked")).select(
                      "disk_id", "d_epoch", "seq", F.col("size").alias("delta"))))
        free_history = (prefix_sum(deltas, "delta", "acc", ["seq"], order_bucket(F.col("seq"), bucket_width),
                                   ["disk_id", "d_epoch"])
                        .join(versions, ["disk_id", "d_epoch"])
                        .select("disk_id", "seq", (F.col("f0") + F.col("acc")).alias("free_after")))
        pl_out = (pl_calls.join(free_history, ["seq", "disk_id"], "left")
                  .select("seq", "status", F.when(F.col("d_present"), F.col("free_after")).alias("free_space_after")))

        # -- counts removed by successful deletes
        def removed(tag: str, out: str) -> DataFrame:
            return pl.where((F.col("tag") == tag) & F.col("linked")).groupBy("seq").agg(F.count(F.lit(1)).alias(out))

        n_copies, disk_placements = removed("deleted", "n_copies"), removed("disk_deleted", "n_placements")

        alive = _current(d_tl, "disk_id", "d_epoch")
        totals = deltas.groupBy("disk_id", "d_epoch").agg(F.sum("delta").alias("acc"))
        version_free = versions.join(totals, ["disk_id", "d_epoch"], "left").select(
            "disk_id", "d_epoch", "f0", (F.col("f0") + F.coalesce("acc", F.lit(0))).alias("free_space"))
        free_final = alive.join(version_free, ["disk_id", "d_epoch"]).select("disk_id", "free_space")
        placements = (
            pl_calls.where(F.col("status") == S.OK).select("photo_id", "disk_id", "seq", "call")
            .unionByName(pl.where(~is_call & F.col("linked")).select(
                "photo_id", "disk_id", "seq",
                F.when(F.col("tag") == "deleted", S.DELETE_PHOTO).otherwise(S.DELETE_DISK).alias("call"))))
        final_placed = _final_links(_held_links(place_pairs, "photo_id"), placements.withColumn("linked", adds), "photo_id")
    else:
        placements = spark.createDataFrame([], "photo_id bigint, disk_id bigint, seq bigint, call string")
        pl_out = spark.createDataFrame([], "seq bigint, status string, free_space_after bigint")
        n_copies = spark.createDataFrame([], "seq bigint, n_copies bigint")
        disk_placements = spark.createDataFrame([], "seq bigint, n_placements bigint")
        final_placed = inv.photo_on_disk.select("photo_id", "disk_id")
        free_final = None
        free_history = spark.createDataFrame([], "disk_id bigint, seq bigint, free_after bigint")
        version_free = (d_tl.where("present").select(F.col("key").alias("disk_id"), F.col("seq").alias("d_epoch"),
                                                     F.col("free_space").cast("bigint").alias("f0"))
                        .withColumn("free_space", F.col("f0")))

    # -- outcomes
    pair_status = pair_ok.select("seq", F.when(F.col("pair_ok"), S.OK).otherwise(S.ALREADY_EXISTS).alias("status"))
    statuses = (ent_status.unionByName(pair_status).unionByName(att_status)
                .withColumn("free_space_after", F.lit(None).cast("bigint"))
                .unionByName(pl_out))
    outcomes = (
        calls.select("seq", "call", "requested_at", "reason")
        .join(statuses, "seq", "left")
        .join(n_copies, "seq", "left").join(disk_placements, "seq", "left").join(att_counts, "seq", "left")
        .select(
            "seq", "call", "requested_at",
            F.when(F.col("reason").isNotNull(), S.BAD_PARAMS).otherwise(F.col("status")).alias("status"),
            F.coalesce("n_copies", F.lit(0)).cast("bigint").alias("n_copies"),
            F.coalesce("n_placements", F.lit(0)).cast("bigint").alias("n_placements"),
            F.coalesce("n_attachments", F.lit(0)).cast("bigint").alias("n_attachments"),
            "free_space_after",
        )
    )

    # -- final tables
    def final_entities(tl: DataFrame, entity: str) -> DataFrame:
        spec = _ENTITY[entity]
        attrs = list(spec["attrs"])
        last = tl.groupBy("key").agg(F.max_by(F.struct("present", *attrs), "seq").alias("l"))
        cols = [F.col("key").alias(spec["table_key"])] + [F.col(f"l.{a}").alias(a) for a in attrs]
        return last.where("l.present").select(*cols)

    disk_final = final_entities(d_tl, S.DISK).withColumn("free_space", F.col("free_space").cast("bigint"))
    if free_final is not None:
        disk_final = disk_final.drop("free_space").join(free_final, "disk_id")
    disk_final = disk_final.select("disk_id", "manufacturing_company", "speed", "free_space", "cost_per_byte")
    final = Inventory(
        photo=final_entities(p_tl, S.PHOTO),
        disk=disk_final,
        ram=final_entities(r_tl, S.RAM),
        photo_on_disk=final_placed,
        ram_on_disk=final_attached,
    )
    ends = _state_at(del_disks, d_tl, "disk_id", "d_", [], bucket_width, crowded).select(
        "disk_id", "d_epoch", F.col("seq").alias("deleted_seq"))
    numbered = prefix_sum(version_free.withColumn("_one", F.lit(1)), "_one", "version", ["d_epoch"],
                          order_bucket(F.col("d_epoch"), bucket_width), ["disk_id"])
    disk_versions = numbered.join(ends, ["disk_id", "d_epoch"], "left").select(
        "disk_id", F.col("version").cast("int").alias("version"),
        F.when(F.col("d_epoch") != INIT_VERSION, F.col("d_epoch")).alias("added_seq"), "deleted_seq",
        F.col("f0").alias("start_free_space"), F.col("free_space").alias("final_free_space"))
    return ReplayResult(outcomes, final, ent_tl, free_history, disk_versions, placements, attachments)
