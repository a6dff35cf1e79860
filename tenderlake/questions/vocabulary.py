"""Portuguese vocabulary for the question parser.

Patterns match lowercase text with accents and punctuation removed. Each mapping lists the more
specific patterns first, because a matched phrase is removed from the question.
"""

import unicodedata

from tenderlake import rules


def normalize_text(text: str) -> str:
    base_chars = (
        c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)
    )
    return "".join(base_chars).lower().replace("-", " ")


NOTICES = r"licitac(ao|oes)|edita(l|is)|compras"
_COUNT_PREFIX = (
    r"(quant[oa]s |(numero|quantidade|total)( total)? de |(?<=mais )|(?<=menos ))"
)
_DATE_PREFIX = r"((data d[ae]|publicou|publicaram) )?"

# Patterns for the features that identify a measure.
FEATURES = {
    "first": rf"{_DATE_PREFIX}(primeira publicacao|pela primeira vez|publicacao mais antiga)",
    "last": rf"{_DATE_PREFIX}(ultima publicacao|pela ultima vez|publicacao mais recente)",
    "when": r"quando",
    "share": r"percentual|porcentagem|proporcao|participacao",
    "high_value": r"alto valor",
    "active": r"(em )?(ativ|abert)[oa]s?",
    "agencies": rf"{_COUNT_PREFIX}orgaos( distintos| diferentes)?",
    "states": rf"{_COUNT_PREFIX}(estados|ufs)( distint[oa]s| diferentes)?",
    "mean": r"valor medio|media (de|d[oa]s?) (valor(es)?|estimativas?)",
    "largest": r"valor maximo|maior (licitacao|edital|compra)",
    "value": r"valor(es)?|estimativas?|estimad[oa]s?|reais|moviment\w+|gast\w+|quanto",
    "count": r"quant[oa]s|quantidade|numero|volume|frequentes?",
}
# Measures supported by the marts, with the feature combinations that select each one.
MEASURES = {
    "first": [{"first"}, {"first", "when"}],
    "last": [{"last"}, {"last", "when"}],
    "share": [{"share"}, {"share", "count"}],
    "active_share": [{"share", "active"}],
    "high_value": [{"high_value"}, {"high_value", "count"}],
    "active": [{"active"}, {"active", "count"}],
    "agencies": [{"agencies"}],
    "states": [{"states"}],
    "mean": [{"mean"}, {"mean", "value"}],
    "largest": [{"largest"}, {"largest", "value"}],
    "value": [{"value"}],
    "notices": [{"count"}],
}
# Fallback patterns, used only when no other measure matches, e.g. 'Qual estado compra mais?'
HINTS = {"notices": rf"{NOTICES}|usad[ao]s?", "value": r"compr(a|am|ou|aram)"}

SUBJECTS = {
    "uf": r"estados?|ufs?",
    "regiao": r"regiao|regioes",
    "modalidade_nome": r"modalidades?",
    "orgao_razao_social": r"orgaos?|comprador(es)?",
    "municipio": r"municipios?|cidades?",
    "orgao_esfera": r"esferas?( de governo)?",
    "orgao_poder": r"poder(es)?",
}
GROUP_BY = rf"(cada|por) ({'|'.join(SUBJECTS.values())})"
# A phrase like 'licitacoes de orgaos federais' is a filter: it does not count or compare agencies.
BUYER_TYPE = (
    r"(?<!numero )(?<!quantidade )(?<!total )(de|dos|pelos|por) orgaos"
    r"(?= federais| estaduais| municipais| do (poder )?(executivo|legislativo|judiciario))"
)
# Prefixes that introduce a municipality or agency name. 'Qual a cidade de Goias...' must not match.
NAME_PREFIXES = {
    "orgao_razao_social": r"orgao chamado",
    "municipio": r"(?<!qual )(?<!qual e )([dn]?[oa]|pel[oa]) (cidade|municipio) d[eoa]",
}

SPHERES = {
    "Federal": "federa(l|is)",
    "Estadual": "estadua(l|is)",
    "Municipal": "municipa(l|is)",
}
# Maps a substring of the normalized procurement method name to its question pattern.
METHODS = {
    "PREGAOELETRONICO": r"preg(ao|oes) eletronicos?",
    "PREGAOPRESENCIAL": r"preg(ao|oes) presencia(l|is)",
    "PREGAO": r"preg(ao|oes)",
    "CONCORRENCIAELETRONICA": r"concorrencias? eletronicas?",
    "CONCORRENCIAPRESENCIAL": r"concorrencias? presencia(l|is)",
    "CONCORRENCIA": r"concorrencias?",
    "LEILAOELETRONICO": r"leil(ao|oes) eletronicos?",
    "LEILAOPRESENCIAL": r"leil(ao|oes) presencia(l|is)",
    "LEILAO": r"leil(ao|oes)",
    "DISPENSA": r"dispensas?",
    "INEXIGIBILIDADE": r"inexigibilidades?",
    "CREDENCIAMENTO": r"credenciamentos?",
    "CONCURSO": r"concursos?",
    "DIALOGOCOMPETITIVO": r"dialogos? competitivos?",
    "MANIFESTACAODEINTERESSE": r"manifestac(ao|oes) de interesse",
    "PREQUALIFICACAO": r"pre qualificac(ao|oes)",
}
# Longest names first, so that 'Mato Grosso' does not match inside 'Mato Grosso do Sul'.
STATES = {
    code: "PA|[dn]o para" if code == "PA" else f"{code}|{normalize_text(name)}"
    for code, name in sorted(
        rules.STATE_NAMES.items(), key=lambda state: -len(state[1])
    )
}
FILTERS = {
    "uf": STATES,
    "regiao": {name: normalize_text(name) for name in rules.REGIONS},
    "orgao_esfera": SPHERES,
    "orgao_poder": {name: normalize_text(name) for name in rules.BRANCHES.values()},
    "modalidade_nome": METHODS,
}
TAX_ID = r"(cnpj )?\d\d\.?\d{3}\.?\d{3}/?\d{4} ?\d\d"

SORT_ORDERS = {
    "lowest": r"menor(es)?|menos|mais baix[oa]s?",
    "highest": r"maior(es)?|mais( alt[oa]s?)?|top|principa(l|is)|lidera",
}
NUMBER_WORDS = {
    2: "dois|duas",
    3: "tres",
    4: "quatro",
    5: "cinco",
    6: "seis",
    7: "sete",
    8: "oito",
    9: "nove",
    10: "dez",
    20: "vinte",
}
COUNTS = {n: f"{n}|{NUMBER_WORDS.get(n, n)}" for n in range(1, 101)}
COMPARISONS = {
    ">=": r"pelo menos|ao menos|no minimo",
    "<=": r"no maximo",
    ">": r"mais (de|que|do que)|acima de|maior (que|do que)|superior a",
    "<": r"menos (de|que|do que)|abaixo de|menor (que|do que)|inferior a",
}
NUMBER = r"(\d{1,3}(\.\d{3})+|\d+)(,\d+)?"
MAGNITUDES = {10**3: "mil", 10**6: "milh(ao|oes)", 10**9: "bilh(ao|oes)"}

# Error messages and patterns for questions that use known words but would be misinterpreted.
UNSUPPORTED = {
    "Os marts não guardam licitações avulsas, só o valor da maior de cada estado.": (
        r"(maiores|menor(es)?|quais( sao)?( [ao]s)?) (licitac(ao|oes)|edita(l|is)|compras?)"
        rf"|({NOTICES}) mais (alt|baix)[oa]s?"
    ),
    "Só sei a média dos valores, não a das contagens.": rf"media de ({NOTICES}|orgaos)",
    "Só sei que parte das licitações está ativa, não como as ativas se dividem.": (
        rf"d[oa]s (({NOTICES}) )?(ativ|abert)[oa]s (esta|estao|e|sao)"
        r"|(participacao|no total d[eoa]s?)\b.* (ativ|abert)[oa]s"
    ),
    "Só sei contar licitações, órgãos e os estados de uma modalidade.": (
        rf"{_COUNT_PREFIX}(regioes|modalidades|municipios|cidades|esferas|poderes|compradores)"
    ),
}
STOP_WORDS = frozenset(
    """a as o os um uma e em no na nos nas do da dos das de por para pelo pela com que qual quais
    sao foi foram ha tem teve possui possuem existem esta estao ainda continua continuam cada
    mostre liste ordene me total ao todo todos todas soma somam somando brasil pais aparece saiu
    usa usam licita licitam publica publicam publicou publicaram publicadas publicados""".split()
)
