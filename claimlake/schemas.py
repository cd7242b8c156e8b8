"""Explicit schemas for the claim feeds. Schema inference is never used."""

CLAIM_TYPES = {
    "siniestro_id": "bigint",
    "fecha_accidente": "string",
    "tipo_seguro": "string",
    "importe_reclamado": "double",
    "dni_asegurado": "string",
    "codigo_proveedor": "string",
}
CLAIM_FIELDS = tuple(CLAIM_TYPES)
CLAIM_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CLAIM_TYPES.items()
)

# Delivery metadata of a landed record: record id, batch id, office id and sent timestamp.
DELIVERY_TYPES = {
    "registro_id": "bigint",
    "lote_id": "bigint",
    "oficina_id": "bigint",
    "emitido_en": "timestamp",
}
DELIVERY_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in DELIVERY_TYPES.items()
)

# Each office assigns its own claim ids, so identifying a claim requires a composite key.
CLAIM_KEY = ("oficina_id", "siniestro_id")

# The lines of business offered: home, car and health.
LINES_OF_BUSINESS = ("HOGAR", "COCHE", "SALUD")

# Per-field validation errors of a rejected claim: error type, field, message, input value and limit, if any.
ERRORS_TYPE = "array<struct<type: string, loc: array<string>, msg: string, input: string, ctx: map<string, string>>>"

TABLE_SCHEMAS = {
    "claims_raw": f"{DELIVERY_SCHEMA}, {CLAIM_SCHEMA}",
    "claims_accepted": f"fila_id bigint, oficina_id bigint, aceptado_en timestamp, {CLAIM_SCHEMA}",
    "claim_corrections": f"cambio_id bigint, oficina_id bigint, cambiado_en timestamp, anulado boolean, {CLAIM_SCHEMA}",
    "claim_lines": "linea_id bigint, fichero_id bigint, texto string",
    "claim_exports": "exportacion_id bigint, contenido string",
    "run_trace": (
        "traza_id bigint, oficina_id bigint, fase string, anotado_en timestamp, estado string, "
        "registros_generados bigint, registros_entrada bigint, registros_validos bigint, "
        "registros_invalidos bigint, motivos_rechazo array<struct<motivo: string, total: bigint>>, "
        "registros_salida bigint, delta_version bigint"
    ),
    "insurance_types": "tipo_seguro string, importe_maximo double",
    "providers": "codigo_proveedor string, tipo_seguro string",
}
