"""Constants and lookup tables for Brazilian public procurement business rules.

Labels stay in Portuguese because they appear in the published tables.
"""

NOT_STATED = "Não informado"

# The portal's codes for government level and branch.
SPHERES = {"E": "Estadual", "F": "Federal", "M": "Municipal"}
BRANCHES = {"E": "Executivo", "L": "Legislativo", "J": "Judiciário"}

# The five regions of Brazil and their states.
REGIONS = {
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MS", "MT"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}
STATE_TO_REGION = {
    state: region for region, states in REGIONS.items() for state in states
}

# Official state names by code.
STATE_NAMES = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AM": "Amazonas",
    "AP": "Amapá",
    "BA": "Bahia",
    "CE": "Ceará",
    "DF": "Distrito Federal",
    "ES": "Espírito Santo",
    "GO": "Goiás",
    "MA": "Maranhão",
    "MG": "Minas Gerais",
    "MS": "Mato Grosso do Sul",
    "MT": "Mato Grosso",
    "PA": "Pará",
    "PB": "Paraíba",
    "PE": "Pernambuco",
    "PI": "Piauí",
    "PR": "Paraná",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RO": "Rondônia",
    "RR": "Roraima",
    "RS": "Rio Grande do Sul",
    "SC": "Santa Catarina",
    "SE": "Sergipe",
    "SP": "São Paulo",
    "TO": "Tocantins",
}

# Value bands and their exclusive upper bounds in BRL. A zero estimate counts as not stated.
VALUE_BANDS = {
    "Até R$ 10k": 10_000,
    "R$ 10k – R$ 50k": 50_000,
    "R$ 50k – R$ 100k": 100_000,
    "R$ 100k – R$ 500k": 500_000,
    "R$ 500k – R$ 1M": 1_000_000,
    "Acima de R$ 1M": None,
}

# Estimates at or above this amount are classified as high value.
HIGH_VALUE_THRESHOLD = 100_000

# Statuses that mark a notice as cancelled.
CANCELLED_STATUSES = ("Revogada", "Anulada")

# The portal's codes for the two most common procurement methods.
ELECTRONIC_AUCTION = 6
WAIVER = 8

# Columns that can change when a notice is amended.
AMENDABLE_COLUMNS = (
    "situacao_compra_nome",
    "valor_total_estimado",
    "valor_total_homologado",
    "data_encerramento",
)
