"""A plain-Python model of the resource extractors, used as a brute-force
reference: it walks each entry's JSON with the standard library and applies
the same rules field by field."""

from __future__ import annotations

import datetime as dt
import json
import re

TOKENS = {"\\n", "null", ""}
MISSING = object()
TS = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?$")


def get(doc, path: str):
    cur = doc
    for part in re.findall(r"[^.\[\]]+|\[\d+\]", path):
        if part.startswith("["):
            i = int(part[1:-1])
            if not isinstance(cur, list) or i >= len(cur):
                return MISSING
            cur = cur[i]
        else:
            if not isinstance(cur, dict) or part not in cur:
                return MISSING
            cur = cur[part]
    return cur


def text(doc, path):
    v = get(doc, path)
    if v is MISSING or v is None:
        return None
    if isinstance(v, str):
        return None if v in TOKENS else v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def timestamp(doc, path):
    s = text(doc, path)
    if s is None:
        return None
    m = TS.match(s)
    if not m:
        return None
    try:
        day = dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None
    h, mi, sec, frac = m.group(2), m.group(3), m.group(4), m.group(5)
    micros = int((frac or "0")[:6].ljust(6, "0"))
    try:
        return dt.datetime(day.year, day.month, day.day, int(h or 0), int(mi or 0), int(sec or 0), micros)
    except ValueError:
        return None


def date(doc, path):
    s = text(doc, path)
    if s is None or not re.match(r"^\d{4}-\d{2}-\d{2}$", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def boolean(doc, path):
    v = get(doc, path)
    return v if isinstance(v, bool) else None


def number(doc, path):
    v = get(doc, path)
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def as_array(doc, path):
    v = get(doc, path)
    if v is MISSING or v is None:
        return None
    return v if isinstance(v, list) else [v]


def strip_ref(s):
    if s is None:
        return None
    for p in ("urn:uuid:", "Patient/"):
        if s.startswith(p):
            return s[len(p):]
    return s


def event_id(entry):
    rid = text(entry, "resource.id")
    if rid is not None:
        return rid
    url = text(entry, "fullUrl")
    return None if url is None else re.sub(r"^urn:uuid:", "", url)


def years(value, as_of=2024):
    return None if value is None else as_of - value.year


def seconds(start, end):
    if start is None or end is None:
        return None
    a = start.replace(microsecond=0)
    b = end.replace(microsecond=0)
    return int((b - a).total_seconds())


def fixed8(x):
    from decimal import ROUND_HALF_UP, Decimal
    return str(Decimal(repr(x)).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP))


def extract(entry, resource: str):
    R = "resource."
    if resource == "patient":
        lat = number(entry, R + "address[0].extension[0].extension[0].valueDecimal")
        lon = number(entry, R + "address[0].extension[0].extension[1].valueDecimal")
        coords = None
        if lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180:
            coords = f"POINT({fixed8(lon)} {fixed8(lat)})"
        dob = date(entry, R + "birthDate")
        return {"patient_id": text(entry, R + "id"), "gender": text(entry, R + "gender"), "dob": dob,
                "age": years(dob),
                "race": text(entry, R + "extension[0].valueCodeableConcept.coding[0].display"),
                "ethnicity": text(entry, R + "extension[1].valueCodeableConcept.coding[0].display"),
                "marital_status": text(entry, R + "maritalStatus.coding[0].code"),
                "multiple_births": boolean(entry, R + "multipleBirthBoolean"),
                "city": text(entry, R + "address[0].city"), "state": text(entry, R + "address[0].state"),
                "postal_code": text(entry, R + "address[0].postalCode"),
                "latitude": lat, "longitude": lon, "coords": coords,
                "file_name": text(entry, R + "identifier[0].value")}
    if resource == "encounter":
        s, e = timestamp(entry, R + "period.start"), timestamp(entry, R + "period.end")
        return {"encounter_id": event_id(entry), "patient_id": strip_ref(text(entry, R + "patient.reference")),
                "encounter_type": text(entry, R + "type[0].text"), "status": text(entry, R + "status"),
                "start_date": s, "end_date": e, "duration_sec": seconds(s, e),
                "event_tracker": text(entry, "fullUrl")}
    if resource == "condition":
        o = timestamp(entry, R + "onsetDateTime")
        return {"condition_id": event_id(entry), "patient_id": strip_ref(text(entry, R + "subject.reference")),
                "condition_type": text(entry, R + "code.coding[0].display"),
                "status": text(entry, R + "clinicalStatus"),
                "verification_status": text(entry, R + "verificationStatus"),
                "onset_date": o, "years_since_onset": years(o), "event_tracker": text(entry, "fullUrl")}
    if resource == "immunization":
        d = timestamp(entry, R + "date")
        return {"immunization_id": event_id(entry), "patient_id": strip_ref(text(entry, R + "patient.reference")),
                "vaccine_type": text(entry, R + "vaccineCode.coding[0].display"), "status": text(entry, R + "status"),
                "not_given_vaccine": boolean(entry, R + "wasNotGiven"),
                "primary_source": boolean(entry, R + "primarySource"),
                "vaccine_date": d, "years_since_vaccine": years(d),
                "event_tracker": text(entry, R + "encounter.reference")}
    if resource == "care_plan":
        return {"care_plan_id": event_id(entry), "patient_id": strip_ref(text(entry, R + "subject.reference")),
                "care_plan_type": text(entry, R + "category[0].coding[0].display"),
                "status": text(entry, R + "status"), "details": as_array(entry, R + "activity"),
                "date_start": date(entry, R + "period.start"),
                "event_tracker": text(entry, R + "context.reference")}
    if resource == "observation":
        return {"observation_id": event_id(entry), "patient_id": strip_ref(text(entry, R + "subject.reference")),
                "observation_type": text(entry, R + "code.coding[0].display"), "status": text(entry, R + "status"),
                "value": number(entry, R + "valueQuantity.value"), "unit": text(entry, R + "valueQuantity.unit"),
                "date_effective": timestamp(entry, R + "effectiveDateTime"),
                "event_tracker": text(entry, R + "encounter.reference")}
    if resource == "diagnostic":
        issued = timestamp(entry, R + "issued")
        return {"diagnostic_id": event_id(entry), "patient_id": strip_ref(text(entry, R + "subject.reference")),
                "diagnostic_type": text(entry, R + "code.coding[0].display"), "status": text(entry, R + "status"),
                "details": as_array(entry, R + "result"), "performed_by": text(entry, R + "performer[0].display"),
                "date_effective": timestamp(entry, R + "effectiveDateTime"), "date_issued": issued,
                "years_since_diagnosis": years(issued), "event_tracker": text(entry, R + "encounter.reference")}
    if resource == "procedure":
        return {"procedure_id": event_id(entry), "patient_id": strip_ref(text(entry, R + "subject.reference")),
                "procedure_type": text(entry, R + "code.coding[0].display"), "status": text(entry, R + "status"),
                "date_performed": timestamp(entry, R + "performedDateTime"),
                "event_tracker": text(entry, R + "encounter.reference")}
    if resource == "med_req":
        details = as_array(entry, R + "dosageInstructions")
        if details is None:
            details = as_array(entry, R + "dosageInstruction")
        return {"med_req_id": event_id(entry), "patient_id": strip_ref(text(entry, R + "patient.reference")),
                "med_req_type": text(entry, R + "stage.coding[0].code"), "status": text(entry, R + "status"),
                "medication": text(entry, R + "medicationCodeableConcept.coding[0].display"),
                "reason": text(entry, R + "reasonReference[0].reference"), "details": details,
                "date_written": timestamp(entry, R + "dateWritten"),
                "event_tracker": text(entry, R + "context.reference")}
    if resource == "intolerance":
        return {"intolerance_id": event_id(entry), "patient_id": strip_ref(text(entry, R + "patient.reference")),
                "intolerance_type": text(entry, R + "type"), "status": text(entry, R + "clinicalStatus"),
                "criticality": text(entry, R + "criticality"), "category": text(entry, R + "category[0]"),
                "details": text(entry, R + "code.coding[0].display"),
                "date_asserted": timestamp(entry, R + "assertedDate")}
    raise KeyError(resource)


RESOURCE_TYPES = {
    "patient": "Patient", "encounter": "Encounter", "condition": "Condition",
    "immunization": "Immunization", "care_plan": "CarePlan", "observation": "Observation",
    "diagnostic": "DiagnosticReport", "procedure": "Procedure", "med_req": "MedicationRequest",
    "intolerance": "AllergyIntolerance",
}


def model_rows(raw_rows, resource: str) -> list[dict]:
    """Expected extractor rows for raw rows given as dicts."""
    out = []
    for r in raw_rows:
        for pos, text_entry in enumerate(r["entry"] or []):
            try:
                entry = json.loads(text_entry)
            except ValueError:
                continue
            if get(entry, "resource.resourceType") != RESOURCE_TYPES[resource]:
                continue
            row = extract(entry, resource)
            row.update(stg_file_name=r["stg_file_name"], stg_file_row=r["stg_file_row"],
                       stg_ts=r["stg_ts"], entry_pos=pos)
            out.append(row)
    return out
