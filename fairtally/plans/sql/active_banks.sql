SELECT id, name FROM banks WHERE contains(name, '村镇银行') AND NOT contains(name, '已废弃')
