SELECT entrega_id, lote, id
FROM pncp_entregas ANTI JOIN raw_licitacoes USING (id)
WHERE id IS NOT NULL
