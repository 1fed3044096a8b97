"""Travel-expense data model: table specs for trips and their payments, tickets and legs.

Column names, order and widths match the published travel data files.
"""

from pyspark.sql.types import DecimalType, IntegerType

from wayledger.functions.measures import inclusive_days, net_total
from wayledger.specs import DerivedColumn, Field, FieldType, TableSpec

DEFAULT_YEAR = 2025
TRIP_ID = "id_viagem"
AGENCY = "nome_orgao_superior"

# Normalized label values that have a special meaning in the analyses.
INVALID_LABEL = "invalido"
REDACTED_NAME = "nome sob reserva"
URGENT = "sim"
CANCELLED = "cancelada"
AIR_TRANSPORT_MODE = "aereo"

TRIPS = TableSpec(
    entity="viagem",
    link=TRIP_ID,
    unique=(TRIP_ID,),
    fields=(
        Field("id_viagem", 20, required=True),
        Field("num_proposta", 20),
        Field("situacao", 50),
        Field("viagem_urgente", 5),
        Field("justificativa_urgencia", kept=False),
        Field("cod_orgao_superior", 20),
        Field("nome_orgao_superior", 255, required=True),
        Field("cod_orgao_solicitante", kept=False),
        Field("nome_orgao_solicitante", kept=False),
        Field("cpf_viajante", kept=False),
        Field("nome_viajante", 255),
        Field("cargo", 255),
        Field("funcao", kept=False),
        Field("descricao_funcao", kept=False),
        Field("data_inicio", kind=FieldType.DATE),
        Field("data_fim", kind=FieldType.DATE),
        Field("destinos", 4000),
        Field("motivo", 4000),
        Field("valor_diarias", kind=FieldType.AMOUNT, non_negative=True),
        Field("valor_passagens", kind=FieldType.AMOUNT),
        Field("valor_devolucao", kind=FieldType.AMOUNT),
        Field("valor_outros_gastos", kind=FieldType.AMOUNT),
    ),
    derived=(
        DerivedColumn(
            "valor_total",
            DecimalType(12, 2),
            lambda: net_total(
                plus=["valor_diarias", "valor_passagens", "valor_outros_gastos"],
                minus=["valor_devolucao"],
            ),
        ),
        DerivedColumn(
            "duracao_dias",
            IntegerType(),
            lambda: inclusive_days("data_inicio", "data_fim"),
        ),
    ),
)

PAYMENTS = TableSpec(
    entity="pagamento",
    link=TRIP_ID,
    row_id="id_pagamento",
    fields=(
        Field("id_viagem", 20, required=True),
        Field("num_proposta", 20),
        Field("cod_orgao_superior", kept=False),
        Field("nome_orgao_superior", kept=False),
        Field("cod_orgao_pagador", kept=False),
        Field("nome_orgao_pagador", 255),
        Field("cod_ug_pagadora", kept=False),
        Field("nome_ug_pagadora", 255),
        Field("tipo_pagamento", 50, required=True),
        Field("valor", kind=FieldType.AMOUNT, non_negative=True),
    ),
)

TICKETS = TableSpec(
    entity="passagem",
    link=TRIP_ID,
    row_id="id_passagem",
    fields=(
        Field("id_viagem", 20, required=True),
        Field("num_proposta", kept=False),
        Field("meio_transporte", 50),
        Field("pais_origem_ida", 60),
        Field("uf_origem_ida", 40),
        Field("cidade_origem_ida", 80),
        Field("pais_destino_ida", 60),
        Field("uf_destino_ida", 40),
        Field("cidade_destino_ida", 80),
        Field("pais_origem_volta", kept=False),
        Field("uf_origem_volta", kept=False),
        Field("cidade_origem_volta", kept=False),
        Field("pais_destino_volta", kept=False),
        Field("uf_destino_volta", kept=False),
        Field("cidade_destino_volta", kept=False),
        Field("valor_passagem", kind=FieldType.AMOUNT, non_negative=True),
        Field("taxa_servico", kind=FieldType.AMOUNT, non_negative=True),
        Field("data_emissao", kind=FieldType.DATE),
        Field("hora_emissao", kept=False),
    ),
)

LEGS = TableSpec(
    entity="trecho",
    link=TRIP_ID,
    row_id="id_trecho",
    unique=(TRIP_ID, "sequencia_trecho"),
    fields=(
        Field("id_viagem", 20, required=True),
        Field("num_proposta", kept=False),
        Field("sequencia_trecho", kind=FieldType.INTEGER),
        Field("origem_data", kind=FieldType.DATE),
        Field("origem_pais", kept=False),
        Field("origem_uf", 40),
        Field("origem_cidade", 80),
        Field("destino_data", kind=FieldType.DATE),
        Field("destino_pais", kept=False),
        Field("destino_uf", 40),
        Field("destino_cidade", 80),
        Field("meio_transporte", 50),
        Field("numero_diarias", kind=FieldType.AMOUNT, non_negative=True),
        Field("missao", kept=False),
    ),
)

CHILD_SPECS = (PAYMENTS, TICKETS, LEGS)
TABLE_SPECS = (TRIPS, *CHILD_SPECS)
