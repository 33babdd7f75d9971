"""A one-call-at-a-time model of the change interface, in plain Python.

Tests compare the set-based Spark operators with it: it keeps the inventory
in dictionaries and applies each call in ascending seq, exactly as the
interface is specified.
"""

from __future__ import annotations

OK, NOT_EXISTS, ALREADY_EXISTS, BAD_PARAMS = "OK", "NOT_EXISTS", "ALREADY_EXISTS", "BAD_PARAMS"

PHOTO_FIELDS = ("photo_id", "description", "disk_size_needed")
DISK_FIELDS = ("disk_id", "manufacturing_company", "speed", "free_space", "cost_per_byte")
RAM_FIELDS = ("ram_id", "size", "company")


def _bad_photo(p):
    return p is None or any(p[f] is None for f in PHOTO_FIELDS) or p["photo_id"] <= 0 or p["disk_size_needed"] < 0


def _bad_disk(d):
    return (d is None or any(d[f] is None for f in DISK_FIELDS) or d["disk_id"] <= 0 or d["speed"] <= 0
            or d["free_space"] < 0 or d["cost_per_byte"] <= 0)


def _bad_ram(r):
    return r is None or any(r[f] is None for f in RAM_FIELDS) or r["ram_id"] <= 0 or r["size"] <= 0


def _bad_id(x):
    return x is None or x <= 0


def _photo_id(c):
    return None if c["photo"] is None else c["photo"]["photo_id"]


def clean_state(photo, disk, ram, pod, rod):
    photos = {r["photo_id"]: dict(r) for r in photo}
    disks = {r["disk_id"]: dict(r) for r in disk}
    rams = {r["ram_id"]: dict(r) for r in ram}
    placed = {(r["photo_id"], r["disk_id"]) for r in pod
              if r["photo_id"] in photos and r["disk_id"] in disks}
    attached = {(r["ram_id"], r["disk_id"]) for r in rod
                if r["ram_id"] in rams and r["disk_id"] in disks}
    return photos, disks, rams, placed, attached


def replay_model(photo, disk, ram, pod, rod, calls):
    """Returns (outcomes by seq, final state, losses of a photo's last copy).

    ``calls`` are row dicts of the change log; a loss is (seq, photo id, call, disk id).
    """
    photos, disks, rams, placed, attached = clean_state(photo, disk, ram, pod, rod)
    by_seq = {}
    for c in calls:
        by_seq.setdefault(c["seq"], c)
    out, losses = {}, []
    for seq in sorted(by_seq):
        c = by_seq[seq]
        call = c["call"]
        res = dict(status=None, n_copies=0, n_placements=0, n_attachments=0, free_space_after=None)
        pid, did, rid = _photo_id(c), c["disk_id"], c["ram_id"]
        if call == "add_photo":
            p = c["photo"]
            if _bad_photo(p):
                res["status"] = BAD_PARAMS
            elif p["photo_id"] in photos:
                res["status"] = ALREADY_EXISTS
            else:
                photos[p["photo_id"]] = dict(p)
                res["status"] = OK
        elif call == "add_disk":
            d = c["disk"]
            if _bad_disk(d):
                res["status"] = BAD_PARAMS
            elif d["disk_id"] in disks:
                res["status"] = ALREADY_EXISTS
            else:
                disks[d["disk_id"]] = dict(d)
                res["status"] = OK
        elif call == "add_ram":
            r = c["ram"]
            if _bad_ram(r):
                res["status"] = BAD_PARAMS
            elif r["ram_id"] in rams:
                res["status"] = ALREADY_EXISTS
            else:
                rams[r["ram_id"]] = dict(r)
                res["status"] = OK
        elif call == "add_disk_and_photo":
            p, d = c["photo"], c["disk"]
            if _bad_photo(p) or _bad_disk(d):
                res["status"] = BAD_PARAMS
            elif p["photo_id"] in photos or d["disk_id"] in disks:
                res["status"] = ALREADY_EXISTS
            else:
                photos[p["photo_id"]] = dict(p)
                disks[d["disk_id"]] = dict(d)
                res["status"] = OK
        elif call == "delete_photo":
            if _bad_id(pid):
                res["status"] = BAD_PARAMS
            elif pid not in photos:
                res["status"] = NOT_EXISTS
            else:
                size = photos.pop(pid)["disk_size_needed"]
                gone = [pr for pr in placed if pr[0] == pid]
                for pr in gone:
                    placed.discard(pr)
                    disks[pr[1]]["free_space"] += size
                res.update(status=OK, n_copies=len(gone))
        elif call == "delete_disk":
            if _bad_id(did):
                res["status"] = BAD_PARAMS
            elif did not in disks:
                res["status"] = NOT_EXISTS
            else:
                del disks[did]
                gp = [pr for pr in placed if pr[1] == did]
                ga = [pr for pr in attached if pr[1] == did]
                placed.difference_update(gp)
                stored = {pr[0] for pr in placed}
                losses += [(seq, pr[0], call, did) for pr in gp if pr[0] not in stored]
                attached.difference_update(ga)
                res.update(status=OK, n_placements=len(gp), n_attachments=len(ga))
        elif call == "delete_ram":
            if _bad_id(rid):
                res["status"] = BAD_PARAMS
            elif rid not in rams:
                res["status"] = NOT_EXISTS
            else:
                del rams[rid]
                ga = [pr for pr in attached if pr[0] == rid]
                attached.difference_update(ga)
                res.update(status=OK, n_attachments=len(ga))
        elif call == "add_photo_to_disk":
            if _bad_id(pid) or _bad_id(did):
                res["status"] = BAD_PARAMS
            else:
                if pid not in photos or did not in disks:
                    res["status"] = NOT_EXISTS
                elif (pid, did) in placed:
                    res["status"] = ALREADY_EXISTS
                elif photos[pid]["disk_size_needed"] > disks[did]["free_space"]:
                    res["status"] = BAD_PARAMS
                else:
                    placed.add((pid, did))
                    disks[did]["free_space"] -= photos[pid]["disk_size_needed"]
                    res["status"] = OK
        elif call == "remove_photo_from_disk":
            if _bad_id(pid) or _bad_id(did):
                res["status"] = BAD_PARAMS
            else:
                if (pid, did) in placed:
                    placed.discard((pid, did))
                    if not any(pr[0] == pid for pr in placed):
                        losses.append((seq, pid, call, did))
                    disks[did]["free_space"] += photos[pid]["disk_size_needed"]
                    res["status"] = OK
                else:
                    res["status"] = NOT_EXISTS
        elif call == "add_ram_to_disk":
            if _bad_id(rid) or _bad_id(did):
                res["status"] = BAD_PARAMS
            elif rid not in rams or did not in disks:
                res["status"] = NOT_EXISTS
            elif (rid, did) in attached:
                res["status"] = ALREADY_EXISTS
            else:
                attached.add((rid, did))
                res["status"] = OK
        elif call == "remove_ram_from_disk":
            if _bad_id(rid) or _bad_id(did):
                res["status"] = BAD_PARAMS
            elif (rid, did) in attached:
                attached.discard((rid, did))
                res["status"] = OK
            else:
                res["status"] = NOT_EXISTS
        if call in ("add_photo_to_disk", "remove_photo_from_disk") and did in disks:
            res["free_space_after"] = disks[did]["free_space"]
        out[seq] = (call, res)
    return out, (photos, disks, rams, placed, attached), losses
