-- One pipe-delimited message per data row, keyed by modem.
SELECT equip_addr AS msg_key, concat_ws('|', coalesce(equip_addr, ''), coalesce(site_id, ''), coalesce(acct_nbr, ''), coalesce(svc_catg_code, ''), coalesce(svc_ocurnc, ''), coalesce(actv_flag, ''), coalesce(hse_id, ''), coalesce(hse_nbr, ''), coalesce(node, ''), coalesce(equip_stats_snr_val, ''), coalesce(equip_stats_tx_val, ''), coalesce(equip_stats_rx_val, ''), coalesce(equip_stats_dtm_gmt, ''), coalesce(serl_nbr, ''), coalesce(cmts_name, ''), coalesce(equip_stats_t3_val, ''), coalesce(port_type, ''), coalesce(item_nbr, ''), coalesce(equip_stats_fec_val, ''), coalesce(cm_icfr, ''), coalesce(ripples, ''), coalesce(upstrm_chnl_bandwidth, ''), coalesce(pre_eq_tap_9, ''), coalesce(pre_eq_tap_10, ''), coalesce(if_index, '')) AS value
FROM modem_stats WHERE equip_addr IS NULL OR equip_addr <> 'EQUIP_ADDR'
